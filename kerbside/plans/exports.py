"""Exports and sink round trips: CSV folders, partitioned folders and append loads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators.columns import split_families
from kerbside.plans.common import default_target
from kerbside.plans.loads import clean_table
from kerbside.session import output_root
from kerbside.sources.csv import read_csv, write_csv
from kerbside.sources.extracts import DIAGNOSIS, OBSERVATIONS, PATIENTS, read_extract, read_raw
from kerbside.sources.targets import Target, write_table

def _export_dir(spark: SparkSession, source_dir: str, name: str) -> str:
    scope = default_target(spark, source_dir).location.rsplit("/", 1)[-1]
    return f"{output_root(spark)}/exports/{scope}/{name}"


def csv_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a CSV folder, read it back with inferred types, and restore the input types.

    Text columns are read as text, so clock times and numbers with leading zeros stay as they are.
    """
    write_csv(df, path)
    back = read_csv(df.sparkSession, path, keep_text=[name for name, kind in df.dtypes if kind == "string"])
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])


def observation_csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """The observation log written as CSV with a header and read back, text columns protected."""
    obs = read_extract(spark, source_dir, OBSERVATIONS)
    return csv_roundtrip(obs, _export_dir(spark, source_dir, "observations_csv"))


def export_partitioned(df: DataFrame, path: str, by: str) -> DataFrame:
    """Write ``df`` to ``path`` partitioned by ``by``, replacing earlier output; read it back.

    Reading uses the written schema, so partition values keep their type and
    NULL comes back as NULL.
    """
    df.write.mode("overwrite").partitionBy(by).parquet(path)
    schema = df.select(*[c for c in df.columns if c != by], by).schema
    return df.sparkSession.read.schema(schema).option("basePath", path).parquet(path)


def patient_master_folder_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the patient master as a folder partitioned by quarter; rows per partition."""
    master = split_families(read_extract(spark, source_dir, PATIENTS))["master"]
    back = export_partitioned(master, _export_dir(spark, source_dir, "patient_master_by_quarter"), "quartername")
    return back.groupBy("quartername").agg(F.count(F.lit(1)).alias("n_rows"))


def append_twice(df: DataFrame, target: Target, table: str) -> DataFrame:
    """Append ``df`` to ``table`` twice (the first append creates it) and return the table."""
    write_table(df, target, table, mode="append")
    write_table(df, target, table, mode="append")
    return target.read(df.sparkSession, table)


def indicator_append_load(spark: SparkSession, source_dir: str, target: Target | None = None) -> DataFrame:
    """Append the diagnosis detail rows twice to a new table, as a rerun of an append load would.

    Without a target the table goes to a folder new to this run, so the
    first append always creates it.
    """
    if target is None:
        target = Target.folder(_export_dir(spark, source_dir, "appends") + "/" + uuid.uuid4().hex)
    return append_twice(clean_table(read_raw(spark, source_dir, DIAGNOSIS)), target, "PATIENT_DIAGNOSIS")


# ---------------------------------------------------------------- reference SQL (DuckDB, over the raw extracts)

#: The round trip returns the log unchanged.
OBSERVATION_CSV_ROUNDTRIP_SQL = "SELECT * FROM observations"

#: Rows per quarter partition of the exported master.
PATIENT_MASTER_FOLDER_EXPORT_SQL = "SELECT quartername, count(*) AS n_rows FROM patients GROUP BY 1"

#: Two appends of the diagnosis rows.
INDICATOR_APPEND_LOAD_SQL = "SELECT * FROM patient_diagnosis UNION ALL SELECT * FROM patient_diagnosis"
