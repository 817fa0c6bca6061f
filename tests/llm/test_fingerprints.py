"""Fingerprints against the share of shingles that texts have in common."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from kerbside.llm.fingerprints import add_fingerprints, likeness, similar_to_first


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def jaccard(a: str, b: str) -> float:
    return len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))


def test_likeness_is_near_the_share_of_common_shingles(spark):
    draw = random.Random(1)
    words = [f"w{k}" for k in range(2000)]
    pairs = []
    for share in np.linspace(0, 1, 60):
        text = [draw.choice(words) for _ in range(300)]
        cut = int(300 * share)
        pairs.append((" ".join(text), " ".join(text[:cut] + [draw.choice(words) for _ in range(300 - cut)])))
    pairs += [("Same Words here", "same words HERE"), ("long " * 200_000, "long " * 5)]
    rows = [(k, *pair, "clash") for k, pair in enumerate(pairs)]
    given = spark.createDataFrame(rows, "doc_id long, text string, edited string, fingerprint string").repartition(3)
    found = add_fingerprints(given, {"text": "a", "edited": "b"}).withColumn("near", likeness(F.col("a"), F.col("b"))).collect()
    errors = [r.near - jaccard(*pairs[r.doc_id]) for r in found]
    assert len(found) == len(pairs) and max(map(abs, errors)) < 0.16 and abs(np.mean(errors)) < 0.02
    assert all(r.near == 1 for r in found if r.doc_id >= 60)


def test_odd_texts(spark):
    """Null, empty and wordless texts, repeated rows and an empty table."""
    rows = [(1, None), (1, None), (2, ""), (3, " \n"), (None, "one"), (4, "one"), (5, "two")]
    given = spark.createDataFrame(rows, "doc_id long, text string")
    found = add_fingerprints(given, {"text": "mark"})
    marks = {(r.doc_id, r.mark) for r in found.collect()}
    assert found.count() == 7 and {(1, ""), (2, ""), (3, "")} <= marks and len({m for _, m in marks}) == 3
    near = dict(found.where("doc_id > 1").select("doc_id", likeness(F.col("mark"), F.lit(""))).collect())
    assert near == {2: 1.0, 3: 1.0, 4: 0.0, 5: 0.0}
    assert add_fingerprints(given.limit(0), {"text": "mark"}).collect() == similar_to_first(given.limit(0)).collect() == []


def test_copies_are_found_beside_their_first(spark):
    """Groups of edited and exact copies: every copy that is similar to its group's first text, and nothing else."""
    draw = random.Random(2)
    words, texts = [f"w{k}" for k in range(3000)], {}
    for group in range(8):
        base = [draw.choice(words) for _ in range(200)]
        texts[group * 100] = " ".join(base)
        for copy in range(1, 30):
            edited = list(base)
            for _ in range(copy % 6):
                edited[draw.randrange(200)] = draw.choice(words)
            texts[group * 100 + copy] = " ".join(edited)
    rows = [*texts.items(), (5, texts[5]), (9001, None), (9002, ""), (None, texts[5])]
    found = {(r.id, r.first_id): r.jaccard for r in similar_to_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    expected = {(k, k // 100 * 100): jaccard(text, texts[k // 100 * 100]) for k, text in texts.items() if k % 100}
    similar = {pair for pair, value in expected.items() if value >= 0.8}
    assert similar <= set(found) and len(similar) > 150
    assert all(abs(value - jaccard(texts[a], texts[b])) < 1e-12 and value >= 0.8 and a // 100 == b // 100 for (a, b), value in found.items())
