"""Hard negatives against a scan of all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, rank string"


def scanned(rows: list[tuple], step: int) -> set[tuple]:
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    whole = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 256).astype(int)
    out = set()
    for a in np.flatnonzero(ids % step == 0):
        scores = whole @ whole[a]
        order = np.lexsort((ids, -scores))
        for p in [k for k in order if labels[k] == labels[a] and k != a][:5]:
            fits = [k for k in order if labels[k] != labels[a] and 30 * scores[p] <= 100 * scores[k] <= 90 * scores[p]]
            out |= {(ids[a], ids[p], r, ids[k], scores[p], scores[k]) for r, k in enumerate(fits[:10], 1)}
    return out


@pytest.mark.parametrize("block", [2**22, 500])
def test_equal_to_a_scan(spark, monkeypatch, block):
    """With repeated and equal vectors, and odd rows that take no part; small blocks make many slabs."""
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "LEAF", 8)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 5))
    vectors = [centres[k % 6] + draw.normal(size=5) * 0.4 for k in range(500)] + [centres[0]] * 150
    rows = [(k, v.astype(np.float32).tolist(), int(draw.integers(4)), "x", "y") for k, v in enumerate(vectors)]
    odd = [(10_000, None, 1), (10_100, [1.0, None, 0.0, 0.0, 0.0], 1), (10_200, [float("nan")] * 5, 1), (10_300, [float("inf")] * 5, 1),
           (10_400, [1.0] * 5, None), (None, [1.0] * 5, 1)]
    given = spark.createDataFrame(rows + rows[:20] + [(*r, "x", "y") for r in odd], SCHEMA).repartition(4)
    found = hard_negatives.mine_hard_negatives(given, F.col("vec_id") % 20 == 0).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == scanned(rows, 20)


def test_few_rows(spark):
    def mined(rows):
        return hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    short, long = (0, [2.0], 1, "", ""), (1, [2.0, 1.0], 1, "", "")
    assert mined([]) == [] and mined([short]) == [] and mined([short, long]) == []
    assert [tuple(r) for r in mined([short, long, (2, [1.0, 9.0], 2, "", ""), (3, [], 2, "", "")])] == [(0, 1, 1, 2, 512 * 512, 512 * 256)]
