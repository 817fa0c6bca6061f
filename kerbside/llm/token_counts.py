"""Token counts of texts from a cache keyed by content and tokenizer.

The cache is a Parquet folder of `(content, tokenizer, n_tokens)`: digests of
a text and of the vocabulary file.  A run joins its texts' digests to the
cache, encodes one text for each digest that is missing, and appends those
counts.  A text that a later run meets again is not encoded again, and a new
vocabulary file never meets counts of an old one.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.tokenizer import encoder_of, read_vocabulary
from kerbside.llm.words import bounded
from kerbside.session import checkpoint_dir, materialize

CACHE = "content binary, tokenizer string, n_tokens long"


def _cached(spark, cache_dir: str, version: str) -> DataFrame:
    try:
        return spark.read.schema(CACHE).parquet(cache_dir).where(F.col("tokenizer") == version).select("content", "n_tokens").distinct()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "content binary, n_tokens long")


def count_tokens(docs: DataFrame, vocabulary_path: str, cache_dir: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 512) -> DataFrame:
    """`(id_col, n_bytes, n_tokens, over_limit)` for every row of `docs`.

    `vocabulary_path` is a .json file of the tokenizers library whose
    tokenizer splits at spaces.  Texts are counted whole, null as empty (no
    tokens), and repeated rows each give a row.  Two runs that append the same
    digest at once leave two equal rows in the cache, which count as one.
    """
    spark = docs.sparkSession
    vocabulary = read_vocabulary(vocabulary_path)
    version = hashlib.sha256(vocabulary).hexdigest()
    shared = spark.sparkContext.broadcast(vocabulary)
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    digest = F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("content")
    rows = materialize(docs.select("id", F.octet_length("text").cast("long").alias("n_bytes"), digest))

    missing = (rows.groupBy("content").agg(F.min("id").alias("of"))
               .join(_cached(spark, cache_dir, version), "content", "left_anti").select("of").distinct())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        for batch in bounded(batches):
            counts = [len(ids) for ids in encoder.ids(batch["text"])]
            yield pa.record_batch([batch["content"], pa.array(counts, pa.int64())], ["content", "n_tokens"])

    (docs.join(missing, F.col("id").eqNullSafe(F.col("of")), "left_semi").select("text", digest)
     .mapInArrow(encoded, "content binary, n_tokens long")
     .select("content", F.lit(version).alias("tokenizer"), "n_tokens")
     .write.mode("append").parquet(cache_dir))
    return (rows.join(_cached(spark, cache_dir, version), "content")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def document_token_counts(spark, sf_dir: str) -> DataFrame:
    """Token counts of all `documents`, with a cache of this run's own in the shared checkpoint folder."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                        f"{checkpoint_dir(spark)}/token-counts-{uuid.uuid4().hex}")
