"""Validation of the extracts: repeated rows and repeated keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.sources.extracts import EXTRACTS, read_extract

#: Id column expected to identify rows of each extract (NULL where none is expected).
EXTRACT_KEYS = {"patients": "patientid", "shift_reports": "shift_report_id", "observations": "id"}


def duplicate_summary(df: DataFrame, table: str, key: str | None) -> DataFrame:
    """``table_name, n_rows, n_distinct_rows, n_null_key, n_repeated_keys`` for one table.

    Distinct rows and repeated keys are both grouped aggregations with
    map-side partial steps, so exact copies collapse before the shuffle.
    """
    name = F.lit(table).alias("table_name")
    distinct = df.distinct().agg(F.count(F.lit(1)).alias("n_distinct_rows")).select(name, "*")
    if key:
        # Rows per key value (NULL included); one pass gives the row count too.
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_k"))
        stats = per_key.agg(
            F.sum("_k").alias("n_rows"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_k"))), F.lit(0)).alias("n_null_key"),
            F.count_if(F.col(key).isNotNull() & (F.col("_k") > 1)).alias("n_repeated_keys"))
    else:
        stats = df.agg(F.count(F.lit(1)).alias("n_rows"),
                       F.lit(None).cast("long").alias("n_null_key"), F.lit(None).cast("long").alias("n_repeated_keys"))
    return (stats.select(name, "*").join(distinct, "table_name")
                 .select("table_name", F.col("n_rows").cast("long"), "n_distinct_rows",
                         F.col("n_null_key").cast("long"), F.col("n_repeated_keys").cast("long")))


def extract_duplicate_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows, NULL keys and repeated keys of every extract."""
    out = None
    for table in EXTRACTS:
        part = duplicate_summary(read_extract(spark, source_dir, table), table, EXTRACT_KEYS.get(table))
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB, over the raw extracts)

def _summary_sql(table: str, key: str | None) -> str:
    if key:
        keyed = (f"(SELECT count(*) FROM {table} WHERE {key} IS NULL) AS n_null_key, "
                 f"(SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL "
                 f"GROUP BY 1 HAVING count(*) > 1)) AS n_repeated_keys")
    else:
        keyed = "CAST(NULL AS BIGINT) AS n_null_key, CAST(NULL AS BIGINT) AS n_repeated_keys"
    return (f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS n_rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_distinct_rows, {keyed}")


#: Rows, distinct rows, NULL keys and repeated keys of every extract.
EXTRACT_DUPLICATE_SUMMARY_SQL = "\nUNION ALL\n".join(_summary_sql(t, EXTRACT_KEYS.get(t)) for t in EXTRACTS)
