"""Streaming jobs fed file by file, stopped and restarted, end equal to the batch jobs."""

import os
import uuid

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from kerbside.plans.loads import indicator_rollup
from kerbside.plans.observations import clean_observations, episodes
from kerbside.plans.common import report_filed_at
from kerbside.plans.loads import resolve_shifts
from kerbside.plans.patients import patient_person_latest
from kerbside.plans.shifts import latest_versions, shift_report_latest
from kerbside.sources.csv import write_csv
from kerbside.sources.extracts import read_extract, read_raw
from kerbside.streaming import jobs
from kerbside.streaming.sinks import KeyedTable


def split_into_files(src_dir, table, dest_root, parts):
    """Copy an extract into a folder of ``parts`` Parquet files, keeping row order."""
    data = pq.read_table(os.path.join(src_dir, table + ".parquet"))
    folder = os.path.join(dest_root, table + ".parquet")
    os.makedirs(folder)
    size = -(-data.num_rows // parts)
    for i in range(parts):
        pq.write_table(data.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))
        os.utime(os.path.join(folder, f"part-{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))
    return folder


def same_rows(a, b):
    """Equal as multisets; doubles are rounded, as sums over batches add in another order."""
    def rounded(d):
        return d.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in d.dtypes])
    a, b = rounded(a.select(*b.columns)), rounded(b)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def staged(scratch, sf, table, parts):
    root = f"{scratch}/stream-{uuid.uuid4().hex}"
    os.makedirs(root)
    folder = split_into_files(sf, table, root, parts)
    return root, folder


def test_rollup_stream_restarts_without_loss_or_duplicates(spark, scratch, sf0001):
    root, folder = staged(scratch, sf0001, "patient_diagnosis", 4)
    hidden = os.path.join(root, "later")
    os.makedirs(hidden)
    for name in ("part-002.parquet", "part-003.parquet"):
        os.rename(os.path.join(folder, name), os.path.join(hidden, name))
    sink, ck = root + "/sink", root + "/ck"
    jobs.start_indicator_rollup(spark, root, sink, ck, max_files_per_trigger=1).awaitTermination()
    for name in ("part-002.parquet", "part-003.parquet"):
        os.rename(os.path.join(hidden, name), os.path.join(folder, name))
    jobs.start_indicator_rollup(spark, root, sink, ck, max_files_per_trigger=1).awaitTermination()
    jobs.start_indicator_rollup(spark, root, sink, ck, max_files_per_trigger=1).awaitTermination()
    want = indicator_rollup(read_extract(spark, sf0001, "patient_diagnosis"), "diagnosis")
    assert same_rows(jobs.rollup_table(sink).read(spark), want)


def test_shift_upsert_stream_handles_out_of_order_versions(spark, scratch, sf0001):
    root, folder = staged(scratch, sf0001, "shift_reports", 5)
    sink, ck = root + "/sink", root + "/ck"
    jobs.start_shift_upsert(spark, root, sink, ck, max_files_per_trigger=1).awaitTermination()
    want = latest_versions(resolve_shifts(read_extract(spark, sf0001, "shift_reports")))
    assert same_rows(jobs.shift_table(sink).read(spark), want)


def test_episode_stream_merges_bridged_episodes(spark, scratch, sf0001):
    root, folder = staged(scratch, sf0001, "observations", 4)
    sink, ck = root + "/sink", root + "/ck"
    jobs.start_episodes(spark, root, sink, ck, max_files_per_trigger=1).awaitTermination()
    want = episodes(clean_observations(read_extract(spark, sf0001, "observations")))
    assert same_rows(jobs.read_episodes(spark, sink), want)


def test_episode_stream_reads_each_row_once(spark, scratch, sf0001):
    base = f"{scratch}/once-{uuid.uuid4().hex}"
    query = jobs.start_episodes(spark, sf0001, f"{base}/sink", f"{base}/progress")
    query.awaitTermination()
    assert sum(p["numInputRows"] for p in query.recentProgress) == read_extract(spark, sf0001, "observations").count()


def test_merge_new_intervals_bridges_stored_episodes(spark):
    import datetime as dt
    t = lambda m: dt.datetime(2020, 1, 1, 10, 0) + dt.timedelta(minutes=m)
    stored = spark.createDataFrame(
        [("a", t(0), t(10), 2, ["x"]), ("a", t(20), t(30), 1, ["y"]), ("a", t(50), t(55), 1, []),
         (None, t(0), t(5), 1, ["z"])],
        "observer string, episode_start timestamp_ntz, episode_end timestamp_ntz, n_observations long, tasks array<string>")
    new = spark.createDataFrame(
        [(1, "a", t(9), t(21), "y"), (2, None, t(5), t(6), None), (3, "b", t(0), t(1), "q")],
        "id long, observer string, start_ts timestamp_ntz, end_ts timestamp_ntz, primary_task string")
    replaced, merged = jobs.merge_new_intervals(stored, new)
    assert sorted((r._okey, r.episode_start) for r in replaced.collect()) == sorted(
        [("v:a", t(0)), ("v:a", t(20)), ("n", t(0))])
    got = sorted(((r.observer or ""), r.episode_start, r.episode_end, r.n_observations, tuple(r.tasks))
                 for r in merged.collect())
    assert got == sorted([("a", t(0), t(30), 4, ("x", "y")), ("", t(0), t(6), 2, ("z",)), ("b", t(0), t(1), 1, ("q",))])


def test_hourly_stream_counts_each_id_once(spark, scratch, sf0001):
    root, folder = staged(scratch, sf0001, "observations", 3)
    sink, ck = root + "/sink", root + "/ck"
    jobs.start_hourly_counts(spark, root, sink, ck, max_files_per_trigger=1).awaitTermination()
    want = jobs.hourly_counts(read_extract(spark, sf0001, "observations"))
    assert same_rows(jobs.hourly_table(sink).read(spark), want)


def test_keyed_table_merge_is_idempotent(spark, scratch):
    table = KeyedTable(f"{scratch}/keyed-{uuid.uuid4().hex}", ["k"], buckets=4)
    batch = spark.createDataFrame([(1, "a"), (None, "n"), (3, "c")], "k int, v string")
    table.merge(batch, 0)
    table.merge(batch, 0)
    table.merge(spark.createDataFrame([(1, "b")], "k int, v string"), 1)
    got = sorted((tuple(r) for r in table.read(spark).collect()), key=str)
    assert got == sorted([(1, "b"), (3, "c"), (None, "n")], key=str)


def test_replayed_batch_does_not_count_twice(spark, sf0001, scratch):
    from kerbside.plans.observations import conversation_episodes
    from kerbside.streaming import jobs
    base = f"{scratch}/replay-{uuid.uuid4().hex}"
    os.makedirs(f"{base}/sink/version=0")  # a first write that was cut off
    for _ in range(2):
        jobs.start_episodes(spark, sf0001, f"{base}/sink", f"{base}/progress").awaitTermination()
        commits = sorted(f for f in os.listdir(f"{base}/progress/commits") if f.isdigit())
        for name in (commits[-1], f".{commits[-1]}.crc"):  # as if stopped between the write and the commit
            os.remove(f"{base}/progress/commits/{name}")
    want = conversation_episodes(spark, sf0001)
    found = jobs.read_episodes(spark, f"{base}/sink").select(*want.columns)
    assert found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()


def test_streams_read_csv_and_empty_extracts(spark, sf0001, scratch):
    source, empty = (f"{scratch}/stream-{name}-{uuid.uuid4().hex}" for name in ("csv", "empty"))
    for table in ("shift_reports", "patient_diagnosis", "observations"):
        rows = read_raw(spark, sf0001, table)
        rows.limit(0).write.parquet(f"{empty}/{table}.parquet")
        if table == "shift_reports":
            write_csv(rows.repartition(3), f"{source}/{table}.csv")
    want = latest_versions(resolve_shifts(read_extract(spark, source, "shift_reports")))
    assert same_rows(jobs.shift_report_stream_upsert(spark, source), want) and want.count() > 50
    for job in (jobs.shift_report_stream_upsert, jobs.indicator_stream_rollup, jobs.observation_stream_hourly_counts, jobs.observation_stream_episodes):
        assert job(spark, empty).columns == job(spark, sf0001).columns and job(spark, empty).isEmpty()


def test_deliveries_merge_into_current_tables_in_any_order(spark, sf0001, scratch):
    """Older filings and quarters applied after newer ones, or twice, change nothing."""
    def delivered(table, job, key, later, split):
        rows, base = read_raw(spark, sf0001, table), f"{scratch}/deliveries-{uuid.uuid4().hex}"
        parts = {"all": rows, "new": rows.where(later), "old": rows.where(~F.coalesce(later, F.lit(False)))}
        for name in ("all", *split):
            parts[name].write.mode("overwrite").parquet(f"{base}/{name}/{table}.parquet")
        want = job(spark, f"{base}/all", KeyedTable(f"{base}/once", [key])).collect()
        merged = KeyedTable(f"{base}/merged", [key], buckets=3)
        for name in split:
            found = job(spark, f"{base}/{name}", merged)
        return sorted(map(str, found.collect())), sorted(map(str, want))

    for split in (("old", "new"), ("new", "old", "old")):
        found, want = delivered("shift_reports", shift_report_latest, "shift_report_id", report_filed_at() > F.lit("2020-06-30").cast("timestamp_ntz"), split)
        assert found == want and len(want) > 50
        found, want = delivered("patients", patient_person_latest, "patientlinkid", F.col("quartername") > "2020 Q3", split)
        assert found == want and len(want) > 50
