"""Conversations of typed content parts as training text, and back.

A turn's parts are text, images, audio or documents.  A visitor goes through
them in order: text is escaped, and each attachment leaves a placeholder and a
record of its reference and of the tokens that it will take once expanded.

The template is `<|turn|>role<|text|>content<|end|>`.  Control strings all
begin with `<|`, which escaped text never holds, so the formatted text can be
read back exactly.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = "struct<kind: string, text: string, reference: string, width: int, height: int, seconds: double, pages: int>"
FORMATTED = "formatted string, loss array<struct<start: long, length: long>>, attachments array<struct<kind: string, reference: string, start: long, tokens: long>>"
TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
PLACEHOLDER = re.compile(r"<\|(?:image|audio|document)\|>")


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


class PartVisitor:
    """Flattens the parts of one turn.  An image takes a token for each square of `patch` pixels."""

    def __init__(self, patch: int = 28, per_second: int = 25, per_page: int = 512):
        self.patch, self.per_second, self.per_page = patch, per_second, per_page
        self.content, self.attachments = "", []

    def visit(self, part: dict) -> None:
        {"image": self.image, "audio": self.audio, "document": self.document}.get(part["kind"], self.text)(part)

    def text(self, part: dict) -> None:
        text = escape(part["text"] or "")
        # Neighbouring parts must not join to a control string.
        self.content += "\\" * (self.content.endswith("<") and text.startswith("|")) + text

    def image(self, part: dict) -> None:
        self._attach(part, math.ceil((part["width"] or 0) / self.patch) * math.ceil((part["height"] or 0) / self.patch))

    def audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * self.per_second))

    def document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * self.per_page)

    def _attach(self, part: dict, tokens: int) -> None:
        self.attachments.append({"kind": part["kind"], "reference": part["reference"], "start": len(self.content), "tokens": tokens})
        self.content += f"<|{part['kind']}|>"


def format_turns(turns: DataFrame, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Each row of `turns` with `formatted`, `loss` and `attachments` for its `role` and `parts`.

    `loss` has the spans of `formatted`, in characters, that a model learns:
    the text of turns whose role is in `learned`, without placeholders.
    `attachments` has each attachment's kind, reference, the place of its
    placeholder and its tokens.  A null role or text counts as empty, a null
    size as none, and a part of another kind as text.  Other columns stay, but
    for any named like the three new ones.
    """
    turns = turns.drop("formatted", "loss", "attachments")

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for role, parts in zip(batch["role"].to_pylist(), batch["parts"].to_pylist()):
                visitor, head = PartVisitor(), f"<|turn|>{escape(role or '')}<|text|>"
                for part in parts or []:
                    if part:
                        visitor.visit(part)
                content, loss, at = visitor.content, [], 0
                if role in learned:
                    for start, end in [*(m.span() for m in PLACEHOLDER.finditer(content)), (len(content),) * 2]:
                        if start > at:
                            loss.append({"start": len(head) + at, "length": start - at})
                        at = end
                for attachment in visitor.attachments:
                    attachment["start"] += len(head)
                rows.append((f"{head}{content}<|end|>", loss, visitor.attachments))
            text, loss, attachments = zip(*rows)
            span, attachment = pa.struct([("start", pa.int64()), ("length", pa.int64())]), pa.struct(
                [("kind", pa.string()), ("reference", pa.string()), ("start", pa.int64()), ("tokens", pa.int64())])
            yield pa.record_batch([*batch.columns, pa.array(text), pa.array(loss, pa.list_(span)), pa.array(attachments, pa.list_(attachment))],
                                  [*batch.schema.names, "formatted", "loss", "attachments"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in turns.schema)
    return turns.mapInArrow(lambda batches: formatted(b for b in batches if len(b)), f"{kept}, {FORMATTED}")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row for each `conv_id` of formatted turns, with digests of what reads back from them.

    Turns come in the order of `turn`, equal ones in that of their text.  A
    task goes through its sorted turns and holds one batch and the state of
    one digest, so a conversation may have any number of turns.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, started, kind = None, False, pa.int64()

        def closed() -> pa.RecordBatch:
            row = (current, n, said.hexdigest(), loss_chars, lost.hexdigest(), chars)
            return pa.record_batch([pa.array([value], t) for value, t in zip(row, (kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()))], names)

        for batch in batches:
            kind = batch["conv_id"].type
            for conversation, text, loss in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss"))):
                if not started or conversation != current:
                    if started:
                        yield closed()
                    current, started, n, loss_chars, chars = conversation, True, 0, 0, 0
                    said, lost = hashlib.sha256(), hashlib.sha256()
                for role, content in TURN.findall(text):
                    said.update(f"{unescape(role)}\n{unescape(PLACEHOLDER.sub('', content))}\n".encode())
                    n += 1
                for span in loss:
                    learned = unescape(text[span["start"] : span["start"] + span["length"]])
                    lost.update(learned.encode())
                    loss_chars += len(learned)
                chars += len(text)
        if started:
            yield closed()

    return (turns.select("conv_id", "turn", "formatted", "loss").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "formatted").select("conv_id", "formatted", "loss")
            .mapInArrow(digested, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))


def text_parts(turns: DataFrame) -> DataFrame:
    """Turns with a plain `text` column as turns of one text part."""
    part = F.struct(F.lit("text").alias("kind"), "text", *(F.lit(None).alias(c) for c in ("reference", "width", "height", "seconds", "pages")))
    return turns.select("conv_id", "turn", "role", F.array(part.cast(PART)).alias("parts"))
