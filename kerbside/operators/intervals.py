"""Interval operators: merging overlapping intervals and joining points to intervals.

Both split the work by time bucket so that no task ever holds a whole key: a
busy observer or site is spread over as many tasks as it has buckets.

Merging (:func:`label_episodes`) walks intervals in start order; an interval
starts a new episode unless it starts at or before the largest end seen so far
(plus a gap).  Inside one (key, bucket) a window computes this.  The largest
end of all earlier buckets, and the start of the episode still open at a
bucket's beginning, come from small per-bucket summaries (one row per key and
bucket) and are joined back, so episodes that run across buckets come out
exactly as a single sequential pass would give them.

Joining (:func:`interval_join`) avoids a nested-loop join: each interval is
exploded into the buckets it covers, points are keyed by their bucket, and an
equi-join on (keys, bucket) is followed by the range predicate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.times import epoch_seconds, seconds_between
from kerbside.session import materialize

def time_bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(epoch_seconds(ts) / F.lit(bucket_seconds)).cast("long")


def _group_key(c: Column) -> Column:
    """A non-NULL text key that is equal for equal values and for NULLs, and distinct otherwise."""
    return F.coalesce(F.concat(F.lit("v:"), c.cast("string")), F.lit("n"))


def label_episodes(df: DataFrame, by: str, start: str, end: str, tiebreak: Sequence[str] = (),
                   gap_seconds: int = 0, carry: Sequence[str] = (),
                   bucket_seconds: int = 3600, materialize_input: bool = True) -> DataFrame:
    """Add ``episode_start`` and ``is_first`` to each interval, and ``prev_<c>`` per carried column.

    Per value of ``by`` (NULL is one value), intervals ordered by ``start``,
    ``end`` and ``tiebreak`` belong to one episode while each next start is at
    or before the largest end so far plus ``gap_seconds``.  ``episode_start``
    is the first start of the row's episode and ``is_first`` marks the row
    that opens it.  For every column ``c`` in ``carry``, ``prev_<c>`` holds
    that column of the row before in the same episode (NULL on the first
    row; use ``is_first`` to tell it from a NULL value).

    ``by`` is replaced by a non-NULL key for partitioning and joins, so the
    joins with the per-bucket summaries are plain equi-joins and reuse the
    windows' partitioning.  The input feeds both a summary and the rows
    joined to it, so it is written once to the checkpoint folder (unless
    ``materialize_input`` is false) instead of being recomputed, and read
    again, for each.
    """
    order = [F.col(start), F.col(end)] + [F.col(t) for t in tiebreak]
    d = df.withColumns({"_key": _group_key(F.col(by)), "_bucket": time_bucket(F.col(start), bucket_seconds)})
    if materialize_input:
        d = materialize(d)

    # Summary 1, one row per (key, bucket): largest end, and the carried values of the last row.
    last_key = F.struct(*order)
    s1_aggs = [F.max(end).alias("_bmax")]
    if carry:
        s1_aggs.append(F.max_by(F.struct(*[F.col(c) for c in carry]), last_key).alias("_blast"))
    s1 = d.groupBy("_key", "_bucket").agg(*s1_aggs)
    wb = Window.partitionBy("_key").orderBy("_bucket")
    s1 = s1.select(
        "_key", "_bucket",
        F.max("_bmax").over(wb.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_end"),
        *([F.lag("_blast", 1).over(wb).alias("_carry_last")] if carry else []),
    )
    d = d.join(s1, ["_key", "_bucket"])

    w = Window.partitionBy("_key", "_bucket").orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    prev_max = F.greatest(F.max(end).over(before), F.col("_carry_end"))
    d = d.withColumn("is_first", prev_max.isNull()
                     | (F.col(start) > F.timestamp_add("SECOND", F.lit(gap_seconds), prev_max)))
    d = d.withColumn("_local_start", F.max(F.when(F.col("is_first"), F.col(start)))
                     .over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    if carry:
        first_in_bucket = F.row_number().over(w) == 1
        d = d.withColumns({
            f"prev_{c}": F.when(F.col("is_first"), F.lit(None))
                          .when(first_in_bucket, F.col("_carry_last")[c])
                          .otherwise(F.lag(c, 1).over(w))
            for c in carry
        })

    # Summary 2, one row per (key, bucket): start of the last episode opened in it,
    # carried forward to later buckets whose first rows continue that episode.
    s2 = d.groupBy("_key", "_bucket").agg(F.max(F.when(F.col("is_first"), F.col(start))).alias("_bstart"))
    s2 = s2.select("_key", "_bucket",
                   F.max("_bstart").over(wb.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_start"))
    d = d.join(s2, ["_key", "_bucket"])
    d = d.withColumn("episode_start", F.coalesce(F.col("_local_start"), F.col("_carry_start")))
    return d.drop("_key", "_bucket", "_carry_end", "_carry_last", "_local_start", "_carry_start")


def merge_intervals(df: DataFrame, by: str, start: str, end: str, tiebreak: Sequence[str] = (),
                    gap_seconds: int = 0, count_distinct: str | None = None,
                    bucket_seconds: int = 3600, materialize_input: bool = True) -> DataFrame:
    """Episodes: ``by, episode_start, episode_end, n_observations, n_tasks, elapsed_seconds``.

    ``n_tasks`` counts distinct non-NULL values of ``count_distinct``.
    """
    labelled = label_episodes(df, by, start, end, tiebreak, gap_seconds, bucket_seconds=bucket_seconds,
                              materialize_input=materialize_input)
    aggs = [F.max(end).alias("episode_end"), F.count(F.lit(1)).alias("n_observations")]
    aggs.append(F.count_distinct(count_distinct).alias("n_tasks") if count_distinct else F.lit(0).cast("long").alias("n_tasks"))
    return (labelled.groupBy(by, "episode_start").agg(*aggs)
            .withColumn("elapsed_seconds", seconds_between(F.col("episode_start"), F.col("episode_end")))
            .select(by, "episode_start", "episode_end", "n_observations", "n_tasks", "elapsed_seconds"))


def interval_join(points: DataFrame, intervals: DataFrame, keys: Sequence[tuple[str, str]],
                  at: str, start: str, end: str, bucket_seconds: int = 3600) -> DataFrame:
    """Pairs of a point and an interval with equal keys where ``start <= at < end``.

    ``keys`` pairs a point column with an interval column; NULL keys never
    match.  Intervals whose end is NULL or not after their start contain
    nothing.  Column names of the two sides must not clash.
    """
    valid = intervals.where(F.col(end).isNotNull() & (F.col(end) > F.col(start)))
    exploded = valid.withColumn("_ib", F.explode(F.sequence(
        time_bucket(F.col(start), bucket_seconds), time_bucket(F.col(end), bucket_seconds))))
    pts = points.where(F.col(at).isNotNull()).withColumn("_pb", time_bucket(F.col(at), bucket_seconds))
    cond = pts["_pb"] == exploded["_ib"]
    for pc, ic in keys:
        cond = cond & (pts[pc] == exploded[ic])
    joined = pts.join(exploded, cond).where((F.col(at) >= F.col(start)) & (F.col(at) < F.col(end)))
    return joined.drop("_pb", "_ib")


def peak_overlap(df: DataFrame, by: str, start: str, end: str, bucket_seconds: int = 3600) -> DataFrame:
    """``(by, peak, peak_start)``: the most intervals under way at once per value of ``by``, and since when.

    An interval is under way from ``start`` up to, but not including, ``end``;
    one that isn't longer than zero is left out.  ``peak_start`` is the earliest
    moment with ``peak`` intervals.

    Starts and ends are swept in order within each time bucket.  How many
    intervals are open as a bucket begins comes from one row per bucket, so no
    task holds all intervals of a busy key.
    """
    ends = F.array(F.struct(F.col(start).alias("_at"), F.lit(1).alias("_change")),
                   F.struct(F.col(end).alias("_at"), F.lit(-1).alias("_change")))
    changes = materialize(df.where(F.col(end) > F.col(start)).select(by, F.inline(ends))
                            .groupBy(by, "_at").agg(F.sum("_change").alias("_change"))
                            .withColumn("_bucket", time_bucket(F.col("_at"), bucket_seconds)))
    earlier = Window.partitionBy(by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    opened = (changes.groupBy(by, "_bucket").agg(F.sum("_change").alias("_change"))
                     .select(by, "_bucket", F.coalesce(F.sum("_change").over(earlier), F.lit(0)).alias("_open")))
    so_far = F.sum("_change").over(Window.partitionBy(by, "_bucket").orderBy("_at"))
    busiest = F.min(F.struct((-(F.col("_open") + F.col("_so_far"))).alias("n"), F.col("_at").alias("at")))
    return (changes.withColumn("_so_far", so_far).join(opened, [by, "_bucket"])
                   .groupBy(by).agg(busiest.alias("_busiest"))
                   .select(by, (-F.col("_busiest.n")).alias("peak"), F.col("_busiest.at").alias("peak_start")))
