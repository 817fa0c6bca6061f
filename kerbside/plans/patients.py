"""Jobs over the wide patient extract: audits, profiles, distributions, persons and the risk model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.headers import header_map_rows
from kerbside.functions.text import is_linked
from kerbside.functions.times import quarter_order
from kerbside.operators.audit import load_audit, non_null_counts
from kerbside.operators.columns import PATIENT_KEYS, drop_sparse_columns, split_families
from kerbside.operators.linkage import connected_components
from kerbside.operators.profiling import (
    correlations,
    crosstab,
    grouped_quantiles_approx,
    histogram,
    profile,
    profile_tables,
    top_indicators,
    value_counts,
)
from kerbside.operators.relational import latest_by_key
from kerbside.plans.common import current_table
from kerbside.sources.extracts import EXTRACTS, PATIENTS, read_extract, read_raw
from kerbside.streaming.sinks import KeyedTable

#: Table of the current record of each person.
PERSON_TABLE = "PERSON_CURRENT"
#: Categorical attributes whose value distributions are reported.
CATEGORICAL_ATTRIBUTES = ("active_status", "gender", "atsi_status", "pensioner", "alcohol_status",
                          "smoking_status", "allergy_status")
#: Numeric attributes binned into histograms.
HISTOGRAM_ATTRIBUTES = ("age", "alcohol_consumption", "smoking_1d_consumption", "smoking_1yr_consumption",
                        "allergy_count", "gp_count_3mth", "gp_count_6mth", "gp_count_12mth", "other_count_6mth")
#: Numeric attributes correlated pairwise, in report order.
CORRELATION_ATTRIBUTES = ("age", "alcohol_consumption", "smoking_1d_consumption", "gp_count_12mth",
                          "other_count_6mth", "hospital_admits_12m", "meas_bmi", "meas_systolicbp",
                          "med_activecount", "diag_chronicdiseaseind", "diag_mentalhealthind",
                          "diag_depressionind", "diag_anxietyind", "diag_drugabuseind")
#: Chronic-disease flag and the flags it is cross-tabulated with.
CHRONIC_FLAG = "diag_chronicdiseaseind"
CROSSTAB_FLAGS = ("diag_mentalhealthind", "diag_depressionind", "diag_anxietyind", "diag_drugabuseind")
#: Usage measures whose per-quarter percentiles are estimated.
USAGE_ATTRIBUTES = ("gp_count_12mth", "other_count_6mth", "alcohol_consumption", "smoking_1yr_consumption")


def patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide patient extract with normalised headers."""
    return read_extract(spark, source_dir, PATIENTS)


def diag_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("diag_")]


def header_normalization_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw header of the six extracts beside its normalised name, flagging collisions."""
    rows = [(table, pos, raw, norm, collides)
            for table in EXTRACTS
            for pos, raw, norm, collides in header_map_rows(read_raw(spark, source_dir, table).columns)]
    return spark.createDataFrame(
        rows, "table_name string, position int, raw_name string, normalised_name string, collides boolean")


def input_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column of every extract with position, type and the table's row count."""
    return load_audit(spark, {t: read_extract(spark, source_dir, t) for t in EXTRACTS})


def patient_non_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-null count of every column of the wide patient extract."""
    return non_null_counts(patients(spark, source_dir))


def patient_sparse_column_prune(spark: SparkSession, source_dir: str, min_non_null: int = 2) -> DataFrame:
    """The patient master table without columns holding fewer than ``min_non_null`` values."""
    master = split_families(patients(spark, source_dir))["master"]
    return drop_sparse_columns(master, min_non_null, keep=PATIENT_KEYS)


def latest_person_records(master: DataFrame) -> DataFrame:
    """One row per linked person: the record of the latest quarter, ties to the larger record id."""
    linked = master.where(is_linked("patientlinkid"))
    return latest_by_key(linked, "patientlinkid", [quarter_order("quartername"), F.col("patientid")])


def patient_person_latest(spark: SparkSession, source_dir: str, table: KeyedTable | None = None) -> DataFrame:
    """Merge master records into the table of persons by link id, the latest quarter winning; return the table.

    Records without a link id, or with the placeholder for unlinked ones, are left out.
    """
    table = table or current_table(spark, source_dir, PERSON_TABLE, "patientlinkid")
    return table.upsert(latest_person_records(split_families(patients(spark, source_dir))["master"]), latest_person_records)


def chronic_disease_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    """Joint counts of the chronic-disease flag against four mental-health and substance flags."""
    return crosstab(patients(spark, source_dir), CHRONIC_FLAG, CROSSTAB_FLAGS)


def patient_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact profile of every column of the wide patient extract."""
    return profile(patients(spark, source_dir), exact=True)


def patient_column_profile_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate profile of every patient column, in bounded memory per column."""
    return profile(patients(spark, source_dir), exact=False)


def extract_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact column profiles of the three long extracts and the shift reports."""
    tables = ("patient_diagnosis", "patient_medicine", "patient_immunisation", "shift_reports")
    return profile_tables({t: read_extract(spark, source_dir, t) for t in tables}, exact=True)


def patient_value_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and share of each value of the categorical patient attributes."""
    return value_counts(patients(spark, source_dir), CATEGORICAL_ATTRIBUTES)


def patient_numeric_histogram(spark: SparkSession, source_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width bins of the numeric patient attributes."""
    return histogram(patients(spark, source_dir), HISTOGRAM_ATTRIBUTES, bins)


def patient_correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of each pair of numeric patient attributes."""
    return correlations(patients(spark, source_dir), CORRELATION_ATTRIBUTES)


def top_diagnosis_indicators(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` diagnosis flags most often set."""
    df = patients(spark, source_dir)
    return top_indicators(df, diag_columns(df), k)


def comorbidity_count_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient records by the number of diagnosis flags set."""
    df = patients(spark, source_dir)
    flags = [F.when(F.col(c).isNotNull() & (F.col(c) != 0), 1).otherwise(0) for c in diag_columns(df)]
    n_flags = sum(flags[1:], flags[0]) if flags else F.lit(0)
    counts = df.groupBy(n_flags.cast("int").alias("n_flags")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy()))


def indicator_by_demographic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prevalence of each diagnosis flag by gender and ATSI status."""
    df = patients(spark, source_dir)
    flags = F.array(*[F.struct(F.lit(c).alias("indicator"), F.col(c).alias("v")) for c in diag_columns(df)])
    longf = df.select("gender", "atsi_status", F.inline(flags))
    v = F.col("v")
    return (longf.groupBy("indicator", "gender", "atsi_status").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(v).alias("n_known"),
        F.count_if(v.isNotNull() & (v != 0)).alias("n_positive"))
        .withColumn("share", F.try_divide(F.col("n_positive"), F.col("n_known")).cast("double")))


def patient_usage_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentiles of visits and consumption per quarter."""
    return grouped_quantiles_approx(patients(spark, source_dir), ["quartername"], USAGE_ATTRIBUTES)


def linkage_edges(df: DataFrame) -> DataFrame:
    """``(patientid, key)``: a linked person id or a Medicare number with white space removed."""
    medicare = F.regexp_replace(F.col("medicare_no"), r"\s", "")
    by_link = df.where(is_linked("patientlinkid")).select(
        "patientid", F.concat(F.lit("L"), F.col("patientlinkid").cast("string")).alias("key"))
    by_medicare = df.where(medicare.isNotNull()).select(
        "patientid", F.concat(F.lit("M"), medicare).alias("key"))
    return by_link.unionByName(by_medicare)


def patient_record_linkage_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records grouped into persons transitively through shared link ids or Medicare numbers."""
    df = patients(spark, source_dir).select("patientid", "patientlinkid", "medicare_no")
    nodes = df.select("patientid").distinct()
    comps = connected_components(nodes, linkage_edges(df), node="patientid", key="key")
    return comps.select("patientid", "component_id", "component_size")


# ---------------------------------------------------------------- reference SQL (DuckDB, over the raw extracts)

#: Spark's simple type name for a DuckDB column type.
_SPARK_TYPE_SQL = ("CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' "
                   "WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END")


def _profile_sql(table: str) -> str:
    """Exact profile of every column of one table, unpivoted as text and read back as numbers."""
    return f"""
WITH t AS (SELECT column_name, {_SPARK_TYPE_SQL} AS data_type FROM information_schema.columns
           WHERE table_name = '{table}'),
u AS (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM {table}) UNPIVOT INCLUDE NULLS (txt FOR column_name IN (COLUMNS(*)))),
v AS (SELECT u.column_name, t.data_type, u.txt,
             CASE WHEN t.data_type IN ('bigint', 'int', 'double') THEN TRY_CAST(u.txt AS DOUBLE) END AS num
      FROM u JOIN t USING (column_name))
SELECT column_name, data_type, count(*) AS n_rows, count(txt) AS non_null, count(*) - count(txt) AS nulls,
       count(DISTINCT txt) AS distinct_values, min(num) AS min_value, max(num) AS max_value, avg(num) AS mean,
       stddev_samp(num) AS stddev, quantile_cont(num, 0.25) AS q1, quantile_cont(num, 0.5) AS median,
       quantile_cont(num, 0.75) AS q3
FROM v GROUP BY column_name, data_type"""


#: Exact profile of every patient column.
PATIENT_COLUMN_PROFILE_SQL = _profile_sql("patients")

#: Exact profiles of the long extracts and the shift reports.
EXTRACT_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, * FROM ({_profile_sql(t)})"
    for t in ("patient_diagnosis", "patient_medicine", "patient_immunisation", "shift_reports"))

#: Non-null count of every patient column.
PATIENT_NON_NULL_COUNTS_SQL = """
WITH t AS (SELECT column_name, CAST(ordinal_position - 1 AS INTEGER) AS position FROM information_schema.columns
           WHERE table_name = 'patients'),
c AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM patients) ON COLUMNS(*) INTO NAME column_name VALUE non_null)
SELECT position, column_name, non_null, (SELECT count(*) FROM patients) AS n_rows FROM c JOIN t USING (column_name)"""

#: Each raw header of the six extracts beside its normalised name.
HEADER_NORMALIZATION_MAP_SQL = """
WITH h AS (SELECT table_name, CAST(ordinal_position - 1 AS INTEGER) AS position, column_name AS raw_name,
                  regexp_replace(lower(column_name), '[^a-z0-9]', '_', 'g') AS normalised_name
           FROM information_schema.columns
           WHERE table_name IN ('patients', 'patient_diagnosis', 'patient_medicine', 'patient_immunisation',
                                'shift_reports', 'observations'))
SELECT *, count(*) OVER (PARTITION BY table_name, normalised_name) > 1 AS collides FROM h"""

#: Every column of every extract with position, type and the table's row count.
INPUT_LOAD_AUDIT_SQL = f"""
WITH n AS (SELECT 'patients' AS table_name, count(*) AS n_rows FROM patients
           UNION ALL SELECT 'patient_diagnosis', count(*) FROM patient_diagnosis
           UNION ALL SELECT 'patient_medicine', count(*) FROM patient_medicine
           UNION ALL SELECT 'patient_immunisation', count(*) FROM patient_immunisation
           UNION ALL SELECT 'shift_reports', count(*) FROM shift_reports
           UNION ALL SELECT 'observations', count(*) FROM observations)
SELECT table_name, CAST(ordinal_position - 1 AS INTEGER) AS position, column_name, {_SPARK_TYPE_SQL} AS data_type, n_rows
FROM information_schema.columns JOIN n USING (table_name)"""

#: Joint counts of the chronic-disease flag against four other flags.
CHRONIC_DISEASE_CROSSTAB_SQL = """
WITH u AS (SELECT * FROM (SELECT diag_chronicdiseaseind AS anchor_value, diag_mentalhealthind, diag_depressionind,
                                 diag_anxietyind, diag_drugabuseind FROM patients)
           UNPIVOT INCLUDE NULLS (other_value FOR other IN (diag_mentalhealthind, diag_depressionind,
                                                            diag_anxietyind, diag_drugabuseind))),
g AS (SELECT other, anchor_value, other_value, count(*) AS n FROM u GROUP BY ALL)
SELECT other, anchor_value, other_value, n, n / sum(n) OVER (PARTITION BY other, anchor_value) AS share FROM g"""

#: Count and share of each value of the categorical attributes.
PATIENT_VALUE_DISTRIBUTION_SQL = """
WITH u AS (SELECT * FROM (SELECT active_status, gender, atsi_status, pensioner, alcohol_status, smoking_status,
                                 allergy_status FROM patients)
           UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
g AS (SELECT column_name, value, count(*) AS n FROM u GROUP BY ALL)
SELECT column_name, value, n, n / (SELECT count(*) FROM patients) AS share FROM g"""


def histogram_sql(table: str, columns: Sequence[str], bins: int = 10) -> str:
    cols = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in columns)
    return f"""
WITH u AS (UNPIVOT (SELECT {cols} FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE v),
r AS (SELECT column_name, min(v) AS lo0, max(v) AS hi0, (max(v) - min(v)) / {bins} AS w FROM u GROUP BY 1),
g AS (SELECT r.column_name, CAST(b AS INTEGER) AS bin,
             CASE WHEN hi0 = lo0 THEN lo0 ELSE lo0 + (b - 1) * w END AS lo,
             CASE WHEN hi0 = lo0 OR b = {bins} THEN hi0 ELSE lo0 + b * w END AS hi
      FROM r, range(1, CASE WHEN r.hi0 = r.lo0 THEN 2 ELSE {bins + 1} END) AS s(b)),
c AS (SELECT u.column_name,
             CAST(CASE WHEN hi0 = lo0 THEN 1 ELSE least({bins}, floor((v - lo0) / w) + 1) END AS INTEGER) AS bin,
             count(*) AS n
      FROM u JOIN r USING (column_name) GROUP BY ALL)
SELECT g.column_name, g.bin, g.lo, g.hi, coalesce(c.n, 0) AS n FROM g LEFT JOIN c USING (column_name, bin)"""


#: Ten equal-width bins of the numeric patient attributes.
PATIENT_NUMERIC_HISTOGRAM_SQL = histogram_sql("patients", HISTOGRAM_ATTRIBUTES)

#: Pearson correlation of each attribute pair over rows where both are present.
PATIENT_CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS x, '{b}' AS y, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"CASE WHEN isnan(corr({a}, {b})) THEN NULL ELSE corr({a}, {b}) END AS r FROM patients"
    for i, a in enumerate(CORRELATION_ATTRIBUTES) for b in CORRELATION_ATTRIBUTES[i + 1:])

#: The five diagnosis flags most often set.
TOP_DIAGNOSIS_INDICATORS_SQL = """
WITH u AS (SELECT * FROM (SELECT COLUMNS('^diag_') FROM patients) UNPIVOT INCLUDE NULLS (v FOR indicator IN (COLUMNS(*)))),
g AS (SELECT indicator, count(*) FILTER (WHERE v IS NOT NULL AND v <> 0) AS n_positive FROM u GROUP BY 1),
k AS (SELECT CAST(row_number() OVER (ORDER BY n_positive DESC, indicator) AS INTEGER) AS rank, indicator, n_positive,
             n_positive / (SELECT count(*) FROM patients) AS share FROM g)
SELECT * FROM k WHERE rank <= 5"""

#: Records by the number of diagnosis flags set.
COMORBIDITY_COUNT_DISTRIBUTION_SQL = """
WITH numbered AS (SELECT row_number() OVER () AS _row, COLUMNS('^diag_') FROM patients),
u AS (SELECT * FROM numbered UNPIVOT INCLUDE NULLS (v FOR indicator IN (COLUMNS('^diag_')))),
f AS (SELECT _row, CAST(count(*) FILTER (WHERE v IS NOT NULL AND v <> 0) AS INTEGER) AS n_flags FROM u GROUP BY 1)
SELECT n_flags, count(*) AS n_rows, count(*) / (SELECT count(*) FROM patients) AS share FROM f GROUP BY 1"""

#: Prevalence of each diagnosis flag by gender and ATSI status.
INDICATOR_BY_DEMOGRAPHIC_SQL = """
WITH u AS (SELECT * FROM (SELECT gender, atsi_status, COLUMNS('^diag_') FROM patients)
           UNPIVOT INCLUDE NULLS (v FOR indicator IN (COLUMNS('^diag_'))))
SELECT indicator, gender, atsi_status, count(*) AS n_rows, count(v) AS n_known,
       count(*) FILTER (WHERE v IS NOT NULL AND v <> 0) AS n_positive,
       CASE WHEN count(v) > 0 THEN count(*) FILTER (WHERE v IS NOT NULL AND v <> 0) / count(v) END AS share
FROM u GROUP BY ALL"""

#: The current master row of every linked person.
PATIENT_PERSON_LATEST_SQL = r"""
WITH m AS (SELECT patientid, patientlinkid, quartername,
                  COLUMNS(lambda c: c NOT IN ('patientid', 'patientlinkid', 'quartername')
                                    AND NOT regexp_matches(c, '^(diag|imm|mbs|meas|med)_'))
           FROM patients WHERE patientlinkid IS NOT NULL AND patientlinkid <> 999),
r AS (SELECT *, row_number() OVER (PARTITION BY patientlinkid ORDER BY
             TRY_CAST(regexp_extract(quartername, '^\s*(\d{4})', 1) AS INTEGER) DESC NULLS LAST,
             TRY_CAST(regexp_extract(quartername, '[Qq]\s*(\d)', 1) AS INTEGER) DESC NULLS LAST,
             quartername DESC NULLS LAST, patientid DESC) AS _rn FROM m)
SELECT * EXCLUDE (_rn) FROM r WHERE _rn = 1"""

