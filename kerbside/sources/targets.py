"""Publishing tables.

A :class:`Target` is where published tables go: a folder of Parquet tables on
shared storage, a JDBC database, or a catalog database.  Jobs return
DataFrames; writing is left to :func:`write_table` and :func:`publish`.

Overwrite replaces a table as a whole, so rerunning a load, or rerunning it
after a stop part-way, converges to the tables of one clean run.  Append adds
rows, creating the table on first use; rerunning an append duplicates rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kerbside.session import output_root


@dataclass(frozen=True)
class Target:
    """Destination of published tables.

    ``kind`` is ``"folder"`` (``location`` is a folder holding one Parquet
    folder per table), ``"jdbc"`` (``location`` is a JDBC URL and
    ``properties`` holds the driver, user and password) or ``"catalog"``
    (``location`` is a database in the session catalog).
    """

    kind: str
    location: str
    properties: Mapping[str, str] = field(default_factory=dict)
    num_partitions: int | None = None
    batch_size: int | None = None

    @classmethod
    def folder(cls, path: str) -> Target:
        return cls("folder", path.rstrip("/"))

    @classmethod
    def jdbc(cls, url: str, properties: Mapping[str, str] | None = None,
             num_partitions: int | None = None, batch_size: int | None = None) -> Target:
        """A JDBC database.  ``num_partitions`` caps concurrent connections on write."""
        return cls("jdbc", url, dict(properties or {}), num_partitions, batch_size)

    @classmethod
    def catalog(cls, database: str) -> Target:
        return cls("catalog", database)

    @classmethod
    def default(cls, spark: SparkSession) -> Target:
        """The session's output folder (see :func:`kerbside.session.output_root`)."""
        return cls.folder(output_root(spark) + "/tables")

    def child(self, name: str) -> Target:
        """A sub-target for tables that must not mix with the main ones."""
        if self.kind == "folder":
            return Target.folder(f"{self.location}/{name}")
        return self

    def path(self, table: str) -> str:
        if self.kind != "folder":
            raise ValueError(f"a {self.kind} target has no folder paths")
        return f"{self.location}/{table}"

    def write(self, df: DataFrame, table: str, mode: str = "overwrite") -> None:
        if self.kind == "folder":
            df.write.mode(mode).parquet(self.path(table))
        elif self.kind == "catalog":
            df.write.mode(mode).saveAsTable(f"{self.location}.{table}")
        elif self.kind == "jdbc":
            props = dict(self.properties)
            if self.num_partitions:
                props["numPartitions"] = str(self.num_partitions)
            if self.batch_size:
                props["batchsize"] = str(self.batch_size)
            df.write.jdbc(self.location, table, mode=mode, properties=props)
        else:
            raise ValueError(f"unknown target kind {self.kind!r}")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if self.kind == "folder":
            return spark.read.parquet(self.path(table))
        if self.kind == "catalog":
            return spark.table(f"{self.location}.{table}")
        if self.kind == "jdbc":
            props = dict(self.properties)
            props.setdefault("pushDownPredicate", "false")
            props.setdefault("preferTimestampNTZ", "true")
            return spark.read.jdbc(self.location, table, properties=props)
        raise ValueError(f"unknown target kind {self.kind!r}")


class AuditedTarget:
    """Writes to a target and keeps, per table, its columns with how many rows and values were written.

    The counts are observed while each write runs, so no extra pass is made.
    """

    def __init__(self, target: Target):
        self.target = target
        self.columns: dict[str, list[tuple[int, str, str, int, int]]] = {}

    def write(self, df: DataFrame, table: str, mode: str = "overwrite") -> None:
        obs = Observation(f"values_{table}")
        values = [F.count(df[f"`{f.name.replace('`', '``')}`"]).alias(f"c{i}") for i, f in enumerate(df.schema.fields)]
        self.target.write(df.observe(obs, F.count(F.lit(1)).alias("n"), *values), table, mode)
        found = obs.get
        self.columns[table] = [(i, f.name, f.dataType.simpleString(), int(found["n"]), int(found[f"c{i}"]))
                               for i, f in enumerate(df.schema.fields)]

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return self.target.read(spark, table)


def write_table(df: DataFrame, target: Target, table: str, mode: str = "overwrite") -> None:
    """Write ``df`` as ``table``: ``overwrite`` replaces it, ``append`` adds rows."""
    if mode not in {"overwrite", "append"}:
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
    target.write(df, table, mode)


def write_counted(df: DataFrame, target: Target, table: str, mode: str = "overwrite") -> tuple[str, int, int]:
    """Write a table and return ``(table, n_rows, n_columns)``.

    The row count is observed while the write runs, so no extra pass is made.
    """
    obs = Observation(f"rows_{table}")
    write_table(df.observe(obs, F.count(F.lit(1)).alias("n")), target, table, mode)
    return table, int(obs.get["n"]), len(df.columns)


class PublishError(RuntimeError):
    """One or more tables failed to publish; the others were written."""

    def __init__(self, failures: dict[str, BaseException], written: list[tuple[str, int, int]]):
        self.failures = failures
        self.written = written
        lines = [f"{name}: {type(err).__name__}: {err}" for name, err in failures.items()]
        super().__init__("failed to publish " + str(len(failures)) + " table(s):\n" + "\n".join(lines))


#: Tables written at the same time by :func:`publish` and :func:`run_all`.
DEFAULT_CONCURRENCY = 4


def run_all(steps: Mapping[str, Callable[[], object]], concurrency: int = DEFAULT_CONCURRENCY
            ) -> tuple[dict[str, object], dict[str, BaseException]]:
    """Run independent write steps as concurrent Spark jobs; return results and failures by name.

    Spark schedules jobs submitted from several threads side by side, so the
    fixed cost of each small job overlaps with the others and large jobs
    share the executors.
    """
    results: dict[str, object] = {}
    failures: dict[str, BaseException] = {}
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        for name, future in futures.items():
            try:
                results[name] = future.result()
            except Exception as err:  # reported with the others once all steps ran
                failures[name] = err
    return results, failures


def publish(source: DataFrame, outputs: Mapping[str, Callable[[DataFrame], DataFrame]],
            target: Target, mode: str = "overwrite", concurrency: int = DEFAULT_CONCURRENCY
            ) -> list[tuple[str, int, int]]:
    """Write several tables derived from one source, reading the source once.

    The source is persisted (memory, spilling to disk) by one pass before the
    outputs are written, concurrently, and released afterwards.  A failing
    output does not stop the others; failures are raised together once every
    output was tried.
    """
    cached = source.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        try:
            cached.count()
        except Exception as err:
            raise PublishError(dict.fromkeys(outputs, err), []) from err
        steps = {table: (lambda t=table, b=build: write_counted(b(cached), target, t, mode))
                 for table, build in outputs.items()}
        results, failures = run_all(steps, concurrency)
    finally:
        cached.unpersist()
    written = [results[t] for t in outputs if t in results]
    if failures:
        raise PublishError(failures, written)
    return written


def manifest(spark: SparkSession, rows: list[tuple[str, int, int]]) -> DataFrame:
    """``(table_name, n_rows, n_columns)`` rows for published tables."""
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, n_columns int")
