"""Structured Streaming jobs: the incremental forms of four batch jobs.

Each job reads an extract as a stream of files in stored order, keeps its
progress in a checkpoint folder, and publishes to a :class:`KeyedTable`
after every micro-batch.  Stopping and restarting with the same checkpoint
and sink neither loses nor duplicates rows.  After the whole extract has
arrived the sink holds exactly the batch job's result.

* ``indicator_stream_rollup``: a streaming aggregation (state per roll-up
  group) whose updated groups replace their stored rows.
* ``shift_report_stream_upsert``: stateless; each batch's latest versions are
  merged into the current table by the latest-filing rule, which is
  idempotent and order-free, so late or out-of-order re-filings are handled.
* ``observation_stream_hourly_counts``: streaming de-duplication of ids and a
  streaming aggregation per site and hour; no watermark is set, so late rows
  still count in their own window.
* ``observation_stream_episodes``: ids are de-duplicated in the stream's
  state store; each batch's new intervals are merged with the stored
  episodes they touch, so episodes bridged by a late row merge, and only
  the observer buckets involved are rewritten.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.headers import normalize_headers
from kerbside.functions.text import site_key
from kerbside.functions.times import hour_start, seconds_between
from kerbside.plans.common import default_target
from kerbside.plans.loads import DIAGNOSIS_ROLLUP_SQL, indicator_rollup, resolve_shifts
from kerbside.plans.observations import (
    CONVERSATION_EPISODES_SQL,
    OBSERVATION_CLEAN_SQL,
    classify,
    clean_columns,
)
from kerbside.operators.intervals import label_episodes, time_bucket
from kerbside.plans.shifts import SHIFT_REPORT_LATEST_SQL, latest_versions
from kerbside.session import output_root
from kerbside.sources.extracts import DIAGNOSIS, OBSERVATIONS, SHIFT_REPORTS, extract_path, read_extract, read_raw
from kerbside.sources.csv import READ_OPTIONS, empty_to_null
from kerbside.streaming.sinks import KeyedTable, is_directory, path_exists

#: Columns of the stored episodes.
EPISODE_SCHEMA = "observer string, episode_start timestamp_ntz, episode_end timestamp_ntz, n_observations long, tasks array<string>"


def stream_extract(spark: SparkSession, source_dir: str, table: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """An extract as a stream of its Parquet or CSV files, headers normalised.

    A folder extract streams its part files; a single-file extract streams
    its parent folder filtered to that file name.
    """
    kind = "parquet" if path_exists(spark, extract_path(source_dir, table)) else "csv"
    path = extract_path(source_dir, table, kind)
    reader = spark.readStream.format(kind).schema(read_raw(spark, source_dir, table).schema)
    if kind == "csv":
        reader = reader.options(**READ_OPTIONS, multiLine=True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not is_directory(spark, path):
        path, name = path.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    df = reader.load(path)
    return normalize_headers(df if kind == "parquet" else empty_to_null(df))


def _start(df: DataFrame, handler, checkpoint: str, output_mode: str, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(handler)
                .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def rollup_table(sink: str) -> KeyedTable:
    return KeyedTable(sink, ["patientlinkid", "diagnosis_indicator_name", "diagnosis_indicator_value"])


def start_indicator_rollup(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain the diagnosis roll-up in ``sink`` as extract files arrive."""
    rolled = indicator_rollup(stream_extract(spark, source_dir, DIAGNOSIS, max_files_per_trigger), "diagnosis")
    table = rollup_table(sink)
    return _start(rolled, table.merge, checkpoint, "update", available_now)


def shift_table(sink: str) -> KeyedTable:
    return KeyedTable(sink, ["shift_report_id"])


def start_shift_upsert(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the current version of every shift report in ``sink`` as reports arrive."""
    reports = stream_extract(spark, source_dir, SHIFT_REPORTS, max_files_per_trigger)
    table = shift_table(sink)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(latest_versions(resolve_shifts(batch)), batch_id, combine=latest_versions)

    return _start(reports, handle, checkpoint, "append", available_now)


def hourly_table(sink: str) -> KeyedTable:
    return KeyedTable(sink, ["site", "window_start"])


def hourly_counts(obs: DataFrame) -> DataFrame:
    """Counts and tagged seconds per site and start hour of clean, de-duplicated observations."""
    clean = classify(obs).where(F.col("reason").isNull()).dropDuplicates(["id"])
    return clean.groupBy(site_key("location").alias("site"),
                         hour_start(F.col("start_ts")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("duration_sec").alias("total_seconds"))


def start_hourly_counts(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain observation counts per site and hour window in ``sink``."""
    counts = hourly_counts(stream_extract(spark, source_dir, OBSERVATIONS, max_files_per_trigger))
    table = hourly_table(sink)
    return _start(counts, table.merge, checkpoint, "update", available_now)


def episode_table(sink: str, buckets: int = 64) -> KeyedTable:
    return KeyedTable(sink, ["observer"], buckets=buckets)


def _touching(stored: DataFrame, new: DataFrame, gap_seconds: int, bucket_seconds: int = 3600) -> DataFrame:
    """Stored episodes of the same observer that overlap a new interval within ``gap_seconds``.

    Both sides are spread over the hour buckets they cover (widened by the
    gap), so the match is an equi-join on (observer, bucket) plus the overlap
    test, never a comparison of every episode with every new row.
    """
    gap = F.lit(gap_seconds)

    def spread(df, start, end, prefix):
        lo = F.timestamp_add("SECOND", -gap, F.col(start))
        hi = F.timestamp_add("SECOND", gap, F.col(end))
        return df.select(
            F.col("_okey").alias(prefix + "okey"), F.col(start).alias(prefix + "s"), F.col(end).alias(prefix + "e"),
            F.explode(F.sequence(time_bucket(lo, bucket_seconds), time_bucket(hi, bucket_seconds))).alias(prefix + "b"))

    st = spread(stored, "episode_start", "episode_end", "_st_")
    nw = spread(new, "start_ts", "end_ts", "_nw_")
    hit = st.join(nw, (F.col("_st_okey") == F.col("_nw_okey")) & (F.col("_st_b") == F.col("_nw_b"))).where(
        (F.col("_st_s") <= F.timestamp_add("SECOND", gap, F.col("_nw_e")))
        & (F.col("_nw_s") <= F.timestamp_add("SECOND", gap, F.col("_st_e"))))
    return hit.select(F.col("_st_okey").alias("_okey"), F.col("_st_s").alias("episode_start")).distinct()


def merge_new_intervals(stored: DataFrame | None, new: DataFrame, gap_seconds: int = 0) -> tuple[DataFrame, DataFrame]:
    """Merge new cleaned observations into stored episodes.

    Returns ``(replaced, merged)``: the keys ``(_okey, episode_start)`` of
    stored episodes absorbed by the merge, and the merged episodes that take
    their place.  Stored episodes are maximal (no two touch), so only new
    intervals can bridge them: the new rows and the stored episodes they
    touch are merged as weighted intervals, and every other stored episode
    stays as it is.
    """
    okey = F.coalesce(F.concat(F.lit("v:"), F.col("observer")), F.lit("n"))
    rows = new.select(okey.alias("_okey"), "observer", "start_ts", "end_ts",
                      F.lit(1).cast("long").alias("n_observations"),
                      F.when(F.col("primary_task").isNotNull(), F.array("primary_task"))
                       .otherwise(F.array().cast("array<string>")).alias("tasks"))
    if stored is None:
        replaced = rows.sparkSession.createDataFrame([], "_okey string, episode_start timestamp_ntz")
        pieces = rows
    else:
        keyed = stored.withColumn("_okey", okey)
        replaced = _touching(keyed, rows, gap_seconds)
        absorbed = (keyed.join(replaced, ["_okey", "episode_start"])
                    .select("_okey", "observer", F.col("episode_start").alias("start_ts"),
                            F.col("episode_end").alias("end_ts"), "n_observations", "tasks"))
        pieces = rows.unionByName(absorbed)
    labelled = label_episodes(pieces, "_okey", "start_ts", "end_ts", gap_seconds=gap_seconds)
    merged = labelled.groupBy("_okey", "episode_start").agg(
        F.first("observer", ignorenulls=True).alias("observer"),
        F.max("end_ts").alias("episode_end"),
        F.sum("n_observations").alias("n_observations"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("tasks")))).alias("tasks"))
    return replaced, merged.select("observer", "episode_start", "episode_end", "n_observations", "tasks")


def start_episodes(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                   available_now: bool = True, max_files_per_trigger: int | None = None,
                   gap_seconds: int = 0) -> StreamingQuery:
    """Maintain conversation episodes in ``sink`` as observation rows arrive.

    Rows are cleaned per row and de-duplicated by id in the stream's state
    store, so each batch sees only first-seen observations.  A batch merges
    its rows with the stored episodes they touch and rewrites the observer
    buckets involved.  A batch replayed after a stop gets the same ids again and
    starts from the table as it was before the batch.
    """
    obs = stream_extract(spark, source_dir, OBSERVATIONS, max_files_per_trigger)
    # Only what episodes are made of is shuffled to find copies.
    clean = clean_columns(classify(obs).where(F.col("reason").isNull()))
    fresh = clean.select("id", "observer", "primary_task", "start_ts", "end_ts").dropDuplicates(["id"])
    table = episode_table(sink)

    def merge(new: DataFrame, batch_id: int) -> None:
        touched = sorted(r[0] for r in new.select(table.bucket_of()).distinct().collect())
        if not touched:
            return
        stored = table.read_buckets(spark, touched, batch_id)
        replaced, merged = merge_new_intervals(stored, new, gap_seconds)
        if stored is None:
            table.replace_buckets(merged, batch_id)
            return
        okey = F.coalesce(F.concat(F.lit("v:"), F.col("observer")), F.lit("n"))
        kept = stored.withColumn("_okey", okey).join(replaced, ["_okey", "episode_start"], "left_anti").drop("_okey")
        table.replace_buckets(kept.unionByName(merged), batch_id)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch is read and de-duplicated again for every action on it; keep it for the merge.
        new = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            merge(new, batch_id)
        finally:
            new.unpersist()

    return _start(fresh, handle, checkpoint, "append", available_now)


def read_episodes(spark: SparkSession, sink: str) -> DataFrame:
    """The episode table in the columns of the batch episode job."""
    return episode_table(sink).read(spark, EPISODE_SCHEMA).select(
        "observer", "episode_start", "episode_end", "n_observations",
        F.size("tasks").cast("long").alias("n_tasks"),
        seconds_between(F.col("episode_start"), F.col("episode_end")).alias("elapsed_seconds"))


def _run_dirs(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str]:
    scope = default_target(spark, source_dir).location.rsplit("/", 1)[-1]
    base = f"{output_root(spark)}/streams/{scope}/{name}/{uuid.uuid4().hex}"
    return base + "/sink", base + "/checkpoint"


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def indicator_stream_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the streaming diagnosis roll-up over the whole extract; return the published table."""
    sink, ck = _run_dirs(spark, source_dir, "indicator_rollup")
    _run(start_indicator_rollup(spark, source_dir, sink, ck))
    return rollup_table(sink).read(spark, indicator_rollup(read_extract(spark, source_dir, DIAGNOSIS), "diagnosis").schema)


def shift_report_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the streaming shift report upsert over the whole extract; return the current table."""
    sink, ck = _run_dirs(spark, source_dir, "shift_upsert")
    _run(start_shift_upsert(spark, source_dir, sink, ck))
    return shift_table(sink).read(spark, resolve_shifts(read_extract(spark, source_dir, SHIFT_REPORTS)).schema)


def observation_stream_hourly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the streaming hourly counts over the whole log; return the per-window table."""
    sink, ck = _run_dirs(spark, source_dir, "hourly_counts")
    _run(start_hourly_counts(spark, source_dir, sink, ck))
    return hourly_table(sink).read(spark, "site string, window_start timestamp_ntz, n long, total_seconds double")


def observation_stream_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the streaming episode maintenance over the whole log; return the episode table."""
    sink, ck = _run_dirs(spark, source_dir, "episodes")
    _run(start_episodes(spark, source_dir, sink, ck))
    return read_episodes(spark, sink)


# ---------------------------------------------------------------- reference SQL (DuckDB, over the raw extracts)

#: After the whole extract has arrived, each stream equals its batch job.
INDICATOR_STREAM_ROLLUP_SQL = DIAGNOSIS_ROLLUP_SQL
SHIFT_REPORT_STREAM_UPSERT_SQL = SHIFT_REPORT_LATEST_SQL
OBSERVATION_STREAM_EPISODES_SQL = CONVERSATION_EPISODES_SQL

#: Clean observations, one per id, per site and start hour.
OBSERVATION_STREAM_HOURLY_COUNTS_SQL = (
    "WITH o AS (" + OBSERVATION_CLEAN_SQL + "),\n"
    "d AS (SELECT DISTINCT ON (id) * FROM o)\n"
    "SELECT lower(trim(location)) AS site, date_trunc('hour', start_ts) AS window_start, count(*) AS n,\n"
    "       sum(duration_sec) AS total_seconds\n"
    "FROM d GROUP BY ALL")
