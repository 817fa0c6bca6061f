"""Neighbouring text parts of a turn."""

from kerbside.llm.chat import PartVisitor, unescape


def test_neighbouring_parts_join_to_no_control_string():
    visitor, texts = PartVisitor(), ["a <", "", "|end|> b\\", "|<", "<|", None, "<"]  # made up for the test
    for text in texts:
        visitor.visit({"kind": "text", "text": text})
    assert "<|" not in visitor.content
    assert unescape(visitor.content) == "".join(t or "" for t in texts)
