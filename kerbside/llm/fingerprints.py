"""MinHash fingerprints of texts: short strings that are as alike as the texts.

Universal hash functions stand for random permutations of all word shingles.
The least value of a text's shingles under each of them makes its signature,
and two signatures agree in about as many places as the share of shingles that
the texts have in common.  Texts that agree in a whole band of neighbouring
places are likely to be alike; a comparison of their shingles tells.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.words import as_bytes, bounded, remembered_hashes, runs, word_hashes
from kerbside.session import materialize

#: Hash functions, words of a shingle, and hex digits that a fingerprint keeps of each least value.
FUNCTIONS, WIDTH, DIGITS = 128, 5, 4
#: Places of a band, and parts that the texts compared with one first text are dealt to.
BAND, PARTS = 5, 256
_FACTORS, _SHIFTS = np.random.default_rng(1).integers(0, 2**64, (2, FUNCTIONS), np.uint64)


def signatures(shingles: list[np.ndarray]) -> np.ndarray:
    """One row per text: the least value of its shingles (one at least) under `x * factor + shift` modulo 2**64."""
    joined = np.concatenate(shingles)
    starts = np.cumsum([0, *map(len, shingles[:-1])])
    out, values = np.empty((len(shingles), FUNCTIONS), np.uint64), np.empty_like(joined)
    for k, (factor, shift) in enumerate(zip(_FACTORS | np.uint64(1), _SHIFTS)):
        np.multiply(joined, factor, out=values)
        values += shift
        out[:, k] = np.minimum.reduceat(values, starts)
    return out


def add_fingerprints(texts: DataFrame, columns: dict[str, str], keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns `keep` of every row of `texts`, and for each item of `columns` the fingerprint of a text column under a new name.

    A text's shingles are its runs of five words (of fewer words, all of them),
    with ASCII capitals as small letters.  Texts with equal shingles have equal
    fingerprints; that of a null or empty text, or one without words, is empty.
    Texts may be of any length, each row counts by itself, and an empty table
    gives an empty one.
    """
    given = texts.select(*(F.col(name).alias(f"kept{k}") for k, name in enumerate(keep)), *(F.col(name).alias(f"text{k}") for k, name in enumerate(columns)))
    kept, read = given.columns[: len(keep)], given.columns[len(keep):]

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = remembered_hashes()
        for batch in bounded(batches, read[0], 500_000):
            found = []
            for name in read:
                shingles = [runs(words, WIDTH) for words in word_hashes(as_bytes(batch[name]), known)]
                own = [s for s in shingles if len(s)]
                marks = iter(signatures(own).astype(">u2").view("S%d" % (2 * FUNCTIONS)).ravel() if own else ())
                found.append(pa.array([_hex(next(marks)) if len(s) else "" for s in shingles], pa.string()))
            yield pa.record_batch([*(batch[name] for name in kept), *found], [*kept, *read])

    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in given.schema.fields[: len(keep)]] + [f"{name} string" for name in read])
    return given.mapInArrow(fingerprint, schema).toDF(*keep, *columns.values())


def _hex(mark: bytes) -> str:
    return mark.ljust(2 * FUNCTIONS, b"\0").hex()


def likeness(a: Column, b: Column) -> Column:
    """The share of places in which two fingerprints agree, from 0 to 1: about the share of shingles in both texts.

    Two empty fingerprints are wholly alike, and an empty one is unlike any other.
    """
    def place(mark: Column, k: Column) -> Column:
        return F.substring(mark.cast("binary"), k * DIGITS + 1, F.lit(DIGITS))

    agree = F.filter(F.sequence(F.lit(0), F.lit(FUNCTIONS - 1)), lambda k: place(a, k) == place(b, k))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(F.size(agree) / FUNCTIONS)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = remembered_hashes()
    for batch in bounded(batches, "text", 500_000):
        sides = zip(*([np.unique(runs(words, WIDTH)) for words in word_hashes(as_bytes(batch[name]), known)] for name in ("text", "first_text")))
        common = [(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)) for a, b in sides]
        yield pa.record_batch([batch["id"], batch["first_id"], pa.array([n / (both - n) for n, both in common], pa.float64())], ["id", "first_id", "jaccard"])


def similar_to_first(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text", jaccard: float = 0.8) -> DataFrame:
    """`(id, first_id, jaccard)`: texts beside the first text, by id, of a band that they share, if their shingles are similar enough.

    A group of copies gives one row for each copy and first text, not one for
    every two copies.  So two texts that resemble each other, but not the first
    of any band that they share, are not compared.  Two texts with four fifths
    of their shingles in common share a band in all but one of 10,000 cases.

    Texts may be of any length.  Rows with a null id, or a text that is null or
    has no words, have no rows, and repeated rows count as one.
    """
    texts = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    count, digits = FUNCTIONS // BAND, BAND * DIGITS
    marks = add_fingerprints(texts, {"text": "mark"}, ["id"]).where("mark <> ''")
    bands = materialize(marks.select("id", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda k: F.substring("mark", k * digits + 1, digits)))))
    firsts = bands.groupBy("pos", "col").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = bands.join(firsts, ["pos", "col"]).where("id <> first_id").select("id", "first_id").distinct()
    pairs = materialize(pairs.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS))))
    once = texts.dropDuplicates(["id"])
    first_texts = pairs.select("first_id", "part").distinct().join(once.select(F.col("id").alias("first_id"), F.col("text").alias("first_text")), "first_id")
    found = pairs.join(once, "id").join(first_texts, ["first_id", "part"]).select("id", "first_id", "text", "first_text")
    id_type = texts.schema["id"].dataType.simpleString()
    return found.mapInArrow(_shared, f"id {id_type}, first_id {id_type}, jaccard double").where(F.col("jaccard") >= jaccard)
