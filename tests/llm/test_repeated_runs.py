"""Periodic runs against a search of all starts and periods."""

from __future__ import annotations

import hashlib
import random

import pytest

from kerbside.llm.repeated_runs import collapse_runs, run_digests, sequence_runs, text_runs


def searched(words: list, copies: int, shortest: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // copies + 1):
        stop = 0
        for start in range(len(words)):
            if start < stop - period:
                continue
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            if stop - start >= max(shortest, copies * period):
                found.setdefault((start, stop - start), period)
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("copies,shortest", [(2, 2), (2, 6), (3, 6), (4, 6)])
def test_runs_equal_a_search(copies, shortest):
    draw = random.Random(copies)
    for letters in (1, 2, 3, 8):
        for _ in range(60):
            values = [draw.randrange(letters) for _ in range(draw.randrange(60))]
            at, period = draw.randrange(len(values) + 1), draw.randrange(1, 9)
            values += (values[at : at + period] or [0]) * draw.randrange(7) + values[:at]
            expected = searched(values, copies, shortest)
            assert sorted(sequence_runs(values, copies, shortest), key=lambda run: (run[0], run[2])) == expected
            assert text_runs([b"w%d" % v for v in values], copies, shortest) == expected


def test_texts(spark):
    """Odd texts, a very long one, repeated rows and columns that clash with those of the result."""
    long = "one two three " * 40_000
    texts = [None, "", " \n", "word", "no run here at all , none", "a a a a a a", "A a A a A a A a end", "x\u00a0y x\u00a0y " * 3, long, long, "so " * 6 + "it goes " * 4 + "on"]
    rows = [(k // 2, text, "x", 1) for k, text in enumerate(texts)]
    given = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int")
    found = sorted((r.doc_id, tuple(tuple(run) for run in r.runs), r.collapsed) for r in collapse_runs(given).collect())
    runs = [(), (), (), (), (), ((0, 6, 1),), ((0, 8, 2),), ((0, 6, 1),), ((0, 120_000, 3),), ((0, 120_000, 3),), ((0, 6, 1), (6, 8, 2))]
    kept = ["", "", "", "word", "no run here at all , none", "a", "A a end", "x\u00a0y", "one two three", "one two three", "so it goes on"]
    assert found == sorted((k // 2, run, text) for k, (run, text) in enumerate(zip(runs, kept)))
    assert collapse_runs(given.limit(0)).collect() == []


def test_digests(spark):
    texts = [(1, "so " * 6 + "it goes " * 4 + "on"), (2, "a b " * 6 + "c " * 6), (3, None)]
    found = {r.doc_id: r for r in run_digests(collapse_runs(spark.createDataFrame(texts, "doc_id long, text string"))).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(found[1]) == (1, 2, 0, 6, 1, 6000, sha("0,6,1\n6,8,2\n"), sha("so it goes on"))
    assert tuple(found[2]) == (2, 2, 0, 12, 2, 6000, sha("0,12,2\n12,6,1\n"), sha("a b c"))
    assert tuple(found[3]) == (3, 0, None, None, None, None, sha(""), sha(""))
