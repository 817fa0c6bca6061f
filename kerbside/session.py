"""Session settings shared by every job.

Jobs work in wall-clock time on ``timestamp_ntz`` columns and parse times from
their parts, so their results don't depend on the session time zone.  Sessions
built here set it to UTC, so that shown timestamps agree everywhere.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Session setting naming the folder that published tables go to.
OUTPUT_DIR_CONF = "spark.kerbside.output.dir"


def build_session(master: str | None = None, app_name: str = "kerbside", **conf: str) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect.

    Adaptive execution stays on so Spark coalesces small shuffles, splits
    skewed join partitions and turns joins against small measured sides into
    broadcasts at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Streaming state (seen ids, running aggregates) lives in RocksDB, off the JVM heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def output_root(spark: SparkSession) -> str:
    """Folder where jobs publish tables unless the caller names a target.

    Taken from ``spark.kerbside.output.dir``; otherwise a ``kerbside`` folder under
    the session's warehouse directory, which a cluster places on shared storage.
    """
    root = _conf(spark, OUTPUT_DIR_CONF)
    if root:
        return root.rstrip("/")
    warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
    return warehouse.rstrip("/") + "/kerbside"


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and return a DataFrame reading it back.

    Used where a plan would otherwise recompute an expensive input for each
    of several consumers; it also cuts the lineage, so a lost executor
    recomputes from the checkpoint rather than from the raw extract.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints.

    Uses the folder the session already names (``spark.checkpoint.dir`` or one
    set on the context).  Only when neither is set, as in a local test session,
    does it set one under the output root.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or _conf(spark, "spark.checkpoint.dir")
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    path = output_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


