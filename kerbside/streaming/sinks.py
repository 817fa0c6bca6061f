"""A keyed Parquet table that streaming micro-batches merge into.

Rows are spread over hash buckets of their key.  A merge reads only the buckets
the batch touches, combines them with the batch and writes them as a new
version in a folder named for the batch.  Spark marks a folder complete as the
last step of writing it, and readers use each bucket's newest complete version.

A batch never reads its own version or a later one.  So a batch that is
replayed after a stop starts from the table as it was before the batch first
ran, and replaces what that run wrote, whether complete or not.  With the
stream's checkpoint this gives exactly-once results for any merge rule.

Older versions stay, since a reader may still use them.  Whoever runs the
stream clears version folders none of whose buckets are current.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET, VERSION = "_bucket", "version="


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


class KeyedTable:
    """A Parquet folder at ``path`` holding rows keyed by ``keys`` in ``buckets`` hash buckets."""

    def __init__(self, path: str, keys: Sequence[str], buckets: int = 64):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.buckets = buckets

    def bucket_of(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def _numbered(self, spark: SparkSession, folder: str, prefix: str) -> dict[int, str]:
        """Sub-folders of a folder that are named for a number."""
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        paths = [f.getPath() for f in files]
        return {int(p.getName().removeprefix(prefix)): p.toString() for p in paths if p.getName().startswith(prefix)}

    def _versions(self, spark: SparkSession) -> dict[int, str]:
        """The folder of each complete version, oldest first."""
        if not is_directory(spark, self.path):
            return {}
        return {version: folder for version, folder in sorted(self._numbered(spark, self.path, VERSION).items())
                if path_exists(spark, f"{folder}/_SUCCESS")}

    def _current(self, spark: SparkSession, before: int | None = None) -> dict[int, str]:
        """The folder of each bucket's newest complete version, of the batches before ``before``."""
        current = {}
        for version, folder in self._versions(spark).items():
            if before is None or version < before:
                current |= self._numbered(spark, folder, f"{BUCKET}=")
        return current

    def read(self, spark: SparkSession, schema: StructType | str | None = None) -> DataFrame:
        """The rows of the newest complete versions; with ``schema``, a table that nothing was merged into is empty."""
        folders = self._current(spark).values()
        if schema is not None and not folders:
            return spark.createDataFrame([], schema)
        return spark.read.parquet(*folders)

    def upsert(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Merge rows of a batch job, as the batch after the last complete one; return the table.

        ``combine`` reduces stored and new rows to the new contents, so merging
        the same rows again, or older ones later, changes nothing if it doesn't
        depend on their order.  One job may merge at a time.
        """
        spark = rows.sparkSession
        self.merge(rows, max(self._versions(spark), default=0) + 1, combine)
        return self.read(spark, rows.schema)

    def read_buckets(self, spark: SparkSession, buckets: Sequence[int], before: int | None = None) -> DataFrame | None:
        """The rows of some buckets as they were before a batch; None if there were none."""
        current = self._current(spark, before)
        folders = [current[b] for b in buckets if b in current]
        return spark.read.parquet(*folders) if folders else None

    def merge(self, batch: DataFrame, batch_id: int, combine: Callable[[DataFrame], DataFrame] | None = None) -> list[int]:
        """Merge a batch; return the buckets it touched.

        Without ``combine`` a batch row replaces the stored row of its key
        (NULL keys compare equal).  With ``combine``, stored and batch rows of
        the touched buckets are unioned and ``combine`` reduces them to the
        new contents.
        """
        spark = batch.sparkSession
        # A micro-batch is recomputed for every action on it; keep it for the merge.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = sorted(r[0] for r in batch.select(self.bucket_of().alias(BUCKET)).distinct().collect())
            if not touched:
                return []
            stored = self.read_buckets(spark, touched, batch_id)
            if stored is None:
                merged = combine(batch) if combine else batch
            elif combine is None:
                on = None
                for k in self.keys:
                    c = stored[k].eqNullSafe(batch[k])
                    on = c if on is None else on & c
                merged = stored.join(batch.select(*self.keys), on, "left_anti").unionByName(batch)
            else:
                merged = combine(stored.unionByName(batch))
            self.replace_buckets(merged.select(*batch.columns), batch_id)
            return touched
        finally:
            batch.unpersist()

    def replace_buckets(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as the batch's version of the buckets that they fall in."""
        keyed = rows.withColumn(BUCKET, self.bucket_of()).repartition(BUCKET)
        (keyed.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(BUCKET).parquet(f"{self.path}/{VERSION}{batch_id}"))
