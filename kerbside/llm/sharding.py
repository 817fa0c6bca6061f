"""Shards that all hold the corpus's mixture of sources, by proportional interleaving.

Within each source, rows are ranked in a seeded random order.  A row's rank
divided by its source's size says how far through the source it comes.  All
rows in the order of that fraction are one interleaved sequence, and cutting
it into equal runs gives every shard its share of every source.

Ranks are counted bucket by bucket: rows are dealt to buckets that follow the
order, each bucket is ranked by itself, and the sizes of the buckets before it
are added.  So neither a large source nor the whole sequence meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.session import materialize

#: Rows that a bucket holds on average when it is ranked.
BUCKET_ROWS = 20_000


def _ranked(rows: DataFrame, within: list[str], fraction: Column, order: list[str], buckets: int, name: str) -> DataFrame:
    """Adds the place of each row (from 0) in the order within its group; `fraction`, from 0 to 1, must follow the order."""
    rows = rows.withColumn("_bucket", F.least(F.floor(fraction * buckets), F.lit(buckets - 1)))
    key = [*within, "_bucket"]
    sizes = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*(within or [F.lit(0)])).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*(F.col(k).alias(f"_{k}_") for k in key), F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}_")) for k in key]
    place = F.row_number().over(Window.partitionBy(*key).orderBy(*order)) - 1
    return (rows.withColumn("_place", place).join(starts, same)
            .withColumn(name, F.col("_start") + F.col("_place"))
            .drop("_bucket", "_place", "_start", *(f"_{k}_" for k in key)))


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  seed: int = 0) -> DataFrame:
    """`(id_col, size, text_crc32, shard, slot)` for every row of `docs`.

    Shards are numbered from 0 and hold row counts at most one apart; `slot`
    is a row's place in its shard, from 0 without gaps.  `size` is the text's
    bytes plus 1 and `text_crc32` the checksum of its bytes, null counting as
    empty.  Rows without a source are a source of their own.  Repeated rows
    each get a slot.  An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.octet_length(text).cast("long").alias("bytes"),
                       F.crc32(text.cast("binary")).alias("crc"))
    rows = materialize(rows.withColumn("draw", F.xxhash64(F.lit(seed), "id", "crc", "bytes")))
    sizes = rows.groupBy("source").agg(F.count(F.lit(1)).alias("of"))
    total = rows.count()
    buckets = 1 + total // BUCKET_ROWS
    drawn = F.col("draw") / F.lit(2.0**64) + 0.5
    ranked = (_ranked(rows, ["source"], drawn, ["draw", "id"], buckets, "rank")
              .join(sizes.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))
    ranked = ranked.withColumn("through", (F.col("rank") + 0.5) / F.col("of"))
    placed = _ranked(ranked, [], F.col("through"), ["through", "source", "draw", "id"], buckets, "position")
    # Integer arithmetic: the shard holds the positions from ceil(shard * total / shards) on.
    shard = F.expr(f"(position * {shards}L) div {max(total, 1)}L")
    first = F.expr(f"(shard * {total}L + {shards - 1}L) div {shards}L")
    return placed.withColumn("shard", shard).select(
        F.col("id").alias(id_col), (F.col("bytes") + 1).alias("size"), F.col("crc").alias("text_crc32"),
        F.col("shard").cast("int").alias("shard"), (F.col("position") - first).alias("slot"))


def document_shards(spark, sf_dir: str) -> DataFrame:
    """All `documents` in eight shards of equal row counts."""
    placed = assign_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
