"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

Features are words and beginnings of words that go with the label clearly more
often than chance among the examples, and do so between different neighbours.
So neither a passage's topic nor copies of one toxic text drown them.
Examples that have any are kept in an inverted index.  Its lists are cut into
blocks with the greatest weight in each, which bounds what a block can add to
a cosine: blocks are visited from the best bound down until none can still
hold a nearer example, so the nearest ones found are exact.

Near examples vote with weights that fall with their distance, and the share
of toxic examples counts as one more vote.  A text without any feature gets
the share of toxic ones among the examples without features.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.words import Remembered, as_bytes, bounded

#: Letters of the beginnings of words that are features besides the words.
BEGINNINGS = (4, 5, 6)
#: Examples in a block of the index.
BLOCK = 64


def _features(word: bytes) -> tuple[str, ...]:
    plain = "".join(c for c in word.decode("utf-8", "replace").casefold() if c.isalnum())
    return (plain, *(plain[:n] + "*" for n in BEGINNINGS if len(plain) >= n)) if plain else ()


class Examples:
    """An index of labelled texts' features, `(id, toxic, {feature: times})`, sorted by id."""

    def __init__(self, examples: list[tuple], idf: dict[str, float], base: float, none: float, nearest: int):
        self.idf, self.base, self.none, self.nearest = idf, base, none, nearest
        self.ids, self.toxic = [e[0] for e in examples], np.array([e[1] for e in examples], float)
        lists: defaultdict[str, defaultdict[int, list]] = defaultdict(lambda: defaultdict(list))
        for k, (_, _, features) in enumerate(examples):
            for feature, weight in self.weights(features).items():
                lists[feature][k // BLOCK].append((k % BLOCK, weight))
        self.lists = {f: {b: tuple(map(np.array, zip(*rows))) for b, rows in blocks.items()} for f, blocks in lists.items()}
        self.greatest = {f: (np.array(list(blocks)), np.array([w.max() for _, w in blocks.values()])) for f, blocks in self.lists.items()}
        self.blocks = -(-len(examples) // BLOCK)

    def weights(self, features: dict[str, int]) -> dict[str, float]:
        """TF-IDF weights, scaled to length 1."""
        weights = {f: (1 + math.log(n)) * self.idf[f] for f, n in features.items()}
        length = math.sqrt(sum(w * w for w in weights.values()))
        return {f: w / length for f, w in weights.items()}

    def near(self, features: dict[str, int]) -> list[tuple[float, int]]:
        """`(cosine, example)` of the nearest examples with a feature in common; of equals, the first."""
        query = {f: w for f, w in self.weights(features).items() if f in self.lists}
        bounds = np.zeros(self.blocks)
        for feature, weight in query.items():
            blocks, greatest = self.greatest[feature]
            bounds[blocks] += weight * greatest
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] == 0 or len(best) == self.nearest and bounds[block] < best[-1][0] - 1e-12:
                break
            cosines = np.zeros(BLOCK)
            for feature, weight in query.items():
                if block in self.lists[feature]:
                    at, own = self.lists[feature][block]
                    cosines[at] += weight * own
            found = [(round(float(cosines[k]), 12), int(block) * BLOCK + int(k)) for k in np.flatnonzero(cosines)]
            best = sorted(best + found, key=lambda x: (-x[0], x[1]))[: self.nearest]
        return best

    def score(self, features: dict[str, int]) -> tuple[float, list[tuple[float, int]]]:
        near = self.near(features) if features else []
        if not near:
            return self.none, near
        votes = np.array([1 / (1.05 - cosine) for cosine, _ in near])
        return float((votes @ self.toxic[[k for _, k in near]] + self.base) / (votes.sum() + 1)), near


def fit_examples(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, sample_rows: int,
                 nearest: int, clear: float) -> Examples:
    """Builds the index from about `sample_rows` labelled texts, drawn by a hash of their ids."""
    labels = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("toxic")))
    share = min(1.0, sample_rows / max(1, labels.count()))
    drawn = labels.where(F.xxhash64("id") / F.lit(2.0**64) + 0.5 < share)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, texts, toxic = Remembered(_features), Counter(), Counter()
        for batch in bounded(batches):
            known.trim()
            for text, label in zip(as_bytes(batch["text"]), batch["toxic"].to_pylist()):
                own = {f for word in set(text.split()) for f in known[word]}
                texts.update(own)
                toxic.update(own if label else ())
        if texts:
            yield pa.record_batch([pa.array(texts), pa.array(texts.values(), pa.int64()), pa.array([toxic[f] for f in texts], pa.int64())],
                                  ["feature", "texts", "toxic"])

    # The sample is bounded, so it is sent to the documents, and those aren't shuffled.
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "id")
    total, positive = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    base = positive / total if total else 0.0
    texts, toxic = F.col("texts"), F.col("toxic")
    telling = ((toxic - texts * base) / F.sqrt(texts * base * (1 - base) + 1) >= clear) & (toxic * 2 > texts)
    likely = {row.feature: row.texts for row in sample.mapInArrow(counted, "feature string, texts long, toxic long").groupBy("feature")
              .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")).where(telling).collect()}

    def in_context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Remembered(lambda word: tuple(f for f in _features(word) if f in likely))
        for batch in bounded(batches):
            places = set()
            for text, label in zip(as_bytes(batch["text"]), batch["toxic"].to_pylist()):
                words = [b"", *text.lower().split(), b""]
                places.update((f, words[k - 1] + b" " + words[k + 1], label)
                              for k, own in enumerate(map(known.__getitem__, words)) for f in own)
            if places:
                yield pa.record_batch([pa.array(column) for column in zip(*places)], ["feature", "context", "toxic"]).cast(
                    pa.schema([("feature", pa.string()), ("context", pa.binary()), ("toxic", pa.int32())]))

    # Copies of one toxic text would make all its words telling.  So what counts is how many
    # different neighbours a feature has, and one that mostly stands between the same ones is none.
    contexts = (sample.mapInArrow(in_context, "feature string, context binary, toxic int").distinct().groupBy("feature")
                .agg(F.count(F.lit(1)).alias("texts"), F.sum("toxic").alias("toxic")).where(telling).collect())
    idf = {row.feature: math.log(1 + total / likely[row.feature]) for row in contexts if 2 * row.texts >= likely[row.feature]}

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Remembered(lambda word: tuple(f for f in _features(word) if f in idf))
        for batch in bounded(batches):
            rows = [dict(Counter(f for word in text.split() for f in known[word])) for text in as_bytes(batch["text"])]
            yield pa.record_batch([batch["id"], batch["toxic"], pa.array([list(r.items()) for r in rows], pa.map_(pa.string(), pa.int64()))],
                                  ["id", "toxic", "features"])

    id_type = sample.schema["id"].dataType.simpleString()
    rows = sample.mapInArrow(found, f"id {id_type}, toxic int, features map<string, bigint>").collect()
    without = [row.toxic for row in rows if not row.features]
    examples = sorted(((row.id, row.toxic, row.features) for row in rows if row.features), key=lambda e: (e[0], e[1], sorted(e[2].items())))
    return Examples(examples, idf, base, (sum(without) + base) / (len(without) + 1), nearest)


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", sample_rows: int = 12_000, nearest: int = 15, clear: float = 5.0) -> DataFrame:
    """`docs` with `score` (0 to 1, higher: toxic likelier), `predicted` (1 from 0.5 on) and `evidence`.

    Labels are learned from about `sample_rows` labelled texts where
    `learn_from` is true, and from nothing but texts.  `evidence` has the
    nearest examples' ids, cosines and labels.  Texts are read whole; null
    counts as empty and gets a score like any text without features.  With
    several labels for an id the greatest counts.  With no labels at all,
    every score is 0.  Columns of `docs` named like the new ones are replaced.
    """
    training = docs if learn_from is None else docs.where(learn_from)
    model = fit_examples(training, labels, id_col, text_col, label_col, sample_rows, nearest, clear)
    shared = docs.sparkSession.sparkContext.broadcast((list(zip(model.ids, model.toxic.tolist())), model))
    docs = docs.drop("score", "predicted", "evidence")
    id_type = docs.schema[id_col].dataType.simpleString()
    evidence = f"array<struct<id: {id_type}, cosine: double, toxic: int>>"

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, model = shared.value
        known = Remembered(lambda word: tuple(f for f in _features(word) if f in model.idf))
        kind = None
        for batch in bounded(batches, text_col):
            known.trim()
            kind = kind or pa.list_(pa.struct([("id", batch[id_col].type), ("cosine", pa.float64()), ("toxic", pa.int32())]))
            results = [model.score(Counter(f for own in filter(None, map(known.__getitem__, text.split())) for f in own))
                       for text in as_bytes(batch[text_col])]
            scores = np.array([score for score, _ in results])
            near = [[{"id": examples[k][0], "cosine": cosine, "toxic": int(examples[k][1])} for cosine, k in own] for _, own in results]
            yield pa.record_batch([*batch.columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)), pa.array(near, kind)],
                                  [*batch.schema.names, "score", "predicted", "evidence"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(scored, f"{kept}, score double, predicted int, evidence {evidence}")


def document_toxicity(spark, sf_dir: str) -> DataFrame:
    """Toxicity of all `documents`, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scored = score_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "evidence")
