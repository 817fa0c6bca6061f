"""From raw documents to packed training sequences.

Four stages: toxic documents go, one document of each group of near-duplicates
stays, documents that hold benchmark passages go, and the rest is packed.  Each
stage's result is written to the shared checkpoint folder and read back as the
next one's documents, so a lost executor repeats work of one stage at most.

All but the last stage return the columns that they got.  Rows are told apart
by id and text, so repeated or missing ids don't take other rows with them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.decontamination import find_leaks
from kerbside.llm.near_duplicates import near_duplicate_groups
from kerbside.llm.packing import pack_documents
from kerbside.llm.toxicity import score_toxicity
from kerbside.session import checkpoint_dir


def _key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """`docs` without the rows whose key is in `gone`."""
    fields = gone.select(F.col("key.doc_id").alias("_doc_id"), F.col("key.text_hash").alias("_text_hash")).distinct()
    return docs.join(fields, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_hash")), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that nearest labelled examples call toxic go."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    plain = docs.select("doc_id", "text", *(F.col(f"`{c}`").alias(f"other_{k}") for k, c in enumerate(others)))
    clean = score_toxicity(plain, spark.read.parquet(f"{sf_dir}/labels.parquet")).where("predicted = 0")
    names = {c: f"other_{k}" for k, c in enumerate(others)}
    return clean.select(*(F.col(names.get(c, c)).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group stays, that with the least id; of rows with its id and text, one.

    Documents without words are in no group, so of them only repeated rows go.
    """
    groups = near_duplicate_groups(docs.select(_key().alias("key"), "text"), id_col="key")
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "doc_id"))
    others = F.struct(F.lit(0), *(F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")))
    wordless = F.when(F.col("text").rlike(r"[^ \x09-\x0D]"), None).otherwise(others)
    # Texts are large, so they are shuffled once: the keys of those that go meet them where repeated rows do.
    rows = docs.select(_key().alias("key"), wordless.alias("wordless"), row.alias("row"))
    met = rows.unionByName(groups.where(~F.col("kept")).select("key"), allowMissingColumns=True)
    return (met.groupBy("key", "wordless").agg(F.first("row", ignorenulls=True).alias("row"), F.bool_or(F.col("row").isNull()).alias("gone"))
            .where("not gone").select("key.doc_id", "row.*").select(*(F.col(f"`{c}`") for c in docs.columns)))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark go."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, find_leaks(docs.select(_key().alias("key"), "text"), benchmark, id_col="key"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of sequences of 2048 ids, with the ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from `documents` in `sf_dir` to packed sequences."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
