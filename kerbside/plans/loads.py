"""The loads: from raw extracts to the fifteen published tables.

Each transformation is a function of DataFrames; each job takes a Spark
session, the folder holding the extracts and optionally a :class:`Target`,
publishes by overwrite and returns what it wrote.

=============================  =====================================================
Table                          Contents
=============================  =====================================================
PATIENT_MASTER                 patient keys and every column in no family
PATIENT_<F>_METRICS            patient keys and one column family (DIAG, IMM, ...)
PATIENT_<KIND>                 a long indicator extract, headers normalised
PATIENT_<KIND>_AGG             non-zero indicators rolled up per person
SHIFT_MEASURES                 shift reports with resolved report date and times
TANDM_MASTER                   observation log master columns with parsed times
TANDM_TASK                     observation tasks split into primary and secondary
=============================  =====================================================
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.headers import normalize_headers
from kerbside.functions.text import split_levels
from kerbside.operators.columns import (
    FAMILY_PREFIXES,
    PATIENT_KEYS,
    filter_nonzero,
    select_columns,
    split_families,
)
from kerbside.operators.relational import group_max
from kerbside.plans.common import default_target, observation_time, with_shift_times
from kerbside.sources.extracts import (
    INDICATOR_EXTRACTS,
    OBSERVATIONS,
    PATIENTS,
    SHIFT_REPORTS,
    read_extract,
    read_raw,
)
from kerbside.sources.targets import (
    DEFAULT_CONCURRENCY,
    AuditedTarget,
    PublishError,
    Target,
    manifest,
    publish,
    run_all,
    write_counted,
)

log = logging.getLogger("kerbside.loads")

#: Observation log columns kept in the master table, in order.
OBSERVATION_MASTER_COLUMNS = (
    "action", "id", "start_time", "end_time", "hour_of_day", "duration_sec",
    "duration_hhmmss", "observer", "observed", "location",
)

#: Published table names.
MASTER_TABLE = "PATIENT_MASTER"
SHIFT_TABLE = "SHIFT_MEASURES"
TANDM_MASTER_TABLE = "TANDM_MASTER"
TANDM_TASK_TABLE = "TANDM_TASK"


def family_table(prefix: str) -> str:
    return f"PATIENT_{prefix.rstrip('_').upper()}_METRICS"


def detail_table(kind: str) -> str:
    return f"PATIENT_{kind.upper()}"


def rollup_table(kind: str) -> str:
    return f"PATIENT_{kind.upper()}_AGG"


# ---------------------------------------------------------------- transformations

def clean_table(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """A generic load: optionally choose columns by raw header name, then normalise headers."""
    return normalize_headers(select_columns(df, columns))


def indicator_rollup(df: DataFrame, kind: str) -> DataFrame:
    """Roll up set indicators to one row per (person, indicator name, value).

    ``df`` is a long extract with normalised headers.  Rows whose value is
    NULL or 0 are dropped (negatives stay; a text value must read as a non-zero
    number after trimming and keeps its original text).  The group's
    ``patientid`` is the largest record id.  The value is a grouping key, and
    NULL link ids and names form groups of their own.
    """
    k = kind.lower()
    name, value = f"{k}_indicator_name", f"{k}_indicator_value"
    rolled = group_max(filter_nonzero(df, value), ["patientlinkid", name, value], "patientid")
    return rolled.select("patientlinkid", name, value, "patientid")


def resolve_shifts(df: DataFrame) -> DataFrame:
    """Shift reports with a non-NULL id, every column kept, resolved times added.

    One output row per input row; repeated ids stay separate.
    """
    return with_shift_times(df.where(F.col("shift_report_id").isNotNull()))


def observation_master(df: DataFrame) -> DataFrame:
    """The ten master columns, unchanged, then the parsed start and end times."""
    return df.select(
        *OBSERVATION_MASTER_COLUMNS,
        observation_time("start_time").alias("start_time_converted"),
        observation_time("end_time").alias("end_time_converted"),
    )


def observation_task(df: DataFrame) -> DataFrame:
    """``action, id, observer`` and the task split on its first two ``|``."""
    primary, secondary = split_levels("task")
    return df.select("action", "id", "observer",
                     primary.alias("primary_task"), secondary.alias("secondary_task"))


# ---------------------------------------------------------------- jobs

def _target(spark: SparkSession, source_dir: str, target: Target | None) -> Target:
    return target or default_target(spark, source_dir)


def _log_load(table: str, df: DataFrame, n_rows: int) -> None:
    log.info("loaded %s: %d rows; schema %s", table, n_rows, df.schema.simpleString())


def wide_split_outputs(df: DataFrame, prefixes: Sequence[str] = FAMILY_PREFIXES,
                       keys: Sequence[str] = PATIENT_KEYS) -> dict:
    """Builders of the six patient tables from the normalised wide extract."""
    outputs = {MASTER_TABLE: lambda d: split_families(d, prefixes, keys)["master"]}
    for prefix in prefixes:
        outputs[family_table(prefix)] = (lambda p: lambda d: split_families(d, prefixes, keys)[p])(prefix)
    return outputs


def publish_patient_split(spark: SparkSession, source_dir: str, target: Target,
                          concurrency: int = DEFAULT_CONCURRENCY) -> list[tuple[str, int, int]]:
    patients = read_extract(spark, source_dir, PATIENTS)
    return publish(patients, wide_split_outputs(patients), target, concurrency=concurrency)


def patient_wide_split(spark: SparkSession, source_dir: str, target: Target | None = None) -> DataFrame:
    """Split the wide patient extract into master and five family tables; return the manifest.

    The source is read once for all six outputs and each is written by overwrite.
    """
    return manifest(spark, publish_patient_split(spark, source_dir, _target(spark, source_dir, target)))


def _family_rows(spark: SparkSession, source_dir: str, key: str) -> DataFrame:
    return split_families(read_extract(spark, source_dir, PATIENTS))[key]


def patient_master_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of PATIENT_MASTER: the keys and every column outside the five families."""
    return _family_rows(spark, source_dir, "master")


def patient_diag_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of PATIENT_DIAG_METRICS: the keys and the diagnosis flags."""
    return _family_rows(spark, source_dir, "diag_")


def patient_imm_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of PATIENT_IMM_METRICS: the keys and the immunisation flags."""
    return _family_rows(spark, source_dir, "imm_")


def patient_mbs_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of PATIENT_MBS_METRICS: the keys and the billing counts."""
    return _family_rows(spark, source_dir, "mbs_")


def patient_meas_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of PATIENT_MEAS_METRICS: the keys and the measurements."""
    return _family_rows(spark, source_dir, "meas_")


def patient_med_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of PATIENT_MED_METRICS: the keys and the medicine counts and flags."""
    return _family_rows(spark, source_dir, "med_")


def publish_detail(spark: SparkSession, source_dir: str, kind: str, target: Target,
                   columns: Sequence[str] | None = None) -> tuple[str, int, int]:
    table = detail_table(kind)
    df = clean_table(read_raw(spark, source_dir, INDICATOR_EXTRACTS[kind]), columns)
    written = write_counted(df, target, table)
    _log_load(table, df, written[1])
    return written


def _detail_load(spark, source_dir, kind, target, columns):
    target = _target(spark, source_dir, target)
    publish_detail(spark, source_dir, kind, target, columns)
    return target.read(spark, detail_table(kind))


def diagnosis_detail_load(spark: SparkSession, source_dir: str, target: Target | None = None,
                          columns: Sequence[str] | None = None) -> DataFrame:
    """Publish the long diagnosis extract as PATIENT_DIAGNOSIS and return the written table."""
    return _detail_load(spark, source_dir, "diagnosis", target, columns)


def medicine_detail_load(spark: SparkSession, source_dir: str, target: Target | None = None,
                         columns: Sequence[str] | None = None) -> DataFrame:
    """Publish the long medicine extract as PATIENT_MEDICINE and return the written table."""
    return _detail_load(spark, source_dir, "medicine", target, columns)


def immunisation_detail_load(spark: SparkSession, source_dir: str, target: Target | None = None,
                             columns: Sequence[str] | None = None) -> DataFrame:
    """Publish the long immunisation extract as PATIENT_IMMUNISATION and return the written table."""
    return _detail_load(spark, source_dir, "immunisation", target, columns)


def publish_rollup(spark: SparkSession, source_dir: str, kind: str, target: Target) -> tuple[str, int, int]:
    df = indicator_rollup(read_extract(spark, source_dir, INDICATOR_EXTRACTS[kind]), kind)
    return write_counted(df, target, rollup_table(kind))


def _rollup_load(spark, source_dir, kind, target):
    target = _target(spark, source_dir, target)
    publish_rollup(spark, source_dir, kind, target)
    return target.read(spark, rollup_table(kind))


def diagnosis_indicator_rollup(spark: SparkSession, source_dir: str, target: Target | None = None) -> DataFrame:
    """Publish PATIENT_DIAGNOSIS_AGG, the roll-up of set diagnosis indicators."""
    return _rollup_load(spark, source_dir, "diagnosis", target)


def medicine_indicator_rollup(spark: SparkSession, source_dir: str, target: Target | None = None) -> DataFrame:
    """Publish PATIENT_MEDICINE_AGG, the roll-up of set medicine indicators."""
    return _rollup_load(spark, source_dir, "medicine", target)


def immunisation_indicator_rollup(spark: SparkSession, source_dir: str, target: Target | None = None) -> DataFrame:
    """Publish PATIENT_IMMUNISATION_AGG, the roll-up of set immunisation indicators."""
    return _rollup_load(spark, source_dir, "immunisation", target)


def shift_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of SHIFT_MEASURES: resolved shift reports (see :func:`resolve_shifts`)."""
    return resolve_shifts(read_extract(spark, source_dir, SHIFT_REPORTS))


def shift_measures_load(spark: SparkSession, source_dir: str, target: Target | None = None) -> DataFrame:
    """Publish SHIFT_MEASURES and return the written table."""
    target = _target(spark, source_dir, target)
    write_counted(shift_measures(spark, source_dir), target, SHIFT_TABLE)
    return target.read(spark, SHIFT_TABLE)


def publish_observations(spark: SparkSession, source_dir: str, target: Target,
                         concurrency: int = DEFAULT_CONCURRENCY) -> list[tuple[str, int, int]]:
    """Write both observation tables, each from a scan of its own columns, so free text is never read."""
    obs = read_extract(spark, source_dir, OBSERVATIONS)
    outputs = {TANDM_MASTER_TABLE: observation_master, TANDM_TASK_TABLE: observation_task}
    results, failures = run_all({table: lambda t=table, b=build: write_counted(b(obs), target, t)
                                 for table, build in outputs.items()}, concurrency)
    if failures:
        raise PublishError(failures, list(results.values()))
    return list(results.values())


def observation_master_load(spark: SparkSession, source_dir: str, target: Target | None = None) -> DataFrame:
    """Publish TANDM_MASTER and return the written table."""
    target = _target(spark, source_dir, target)
    write_counted(observation_master(read_extract(spark, source_dir, OBSERVATIONS)), target, TANDM_MASTER_TABLE)
    return target.read(spark, TANDM_MASTER_TABLE)


def observation_task_load(spark: SparkSession, source_dir: str, target: Target | None = None) -> DataFrame:
    """Publish TANDM_TASK and return the written table."""
    target = _target(spark, source_dir, target)
    write_counted(observation_task(read_extract(spark, source_dir, OBSERVATIONS)), target, TANDM_TASK_TABLE)
    return target.read(spark, TANDM_TASK_TABLE)


def load_all(spark: SparkSession, source_dir: str, target: Target,
             concurrency: int = DEFAULT_CONCURRENCY) -> list[tuple[str, int, int]]:
    """Run every load and publish the fifteen tables by overwrite.

    The loads are independent and run as concurrent Spark jobs.  Each table
    is replaced whole, so a rerun, or a rerun after a stop part-way,
    converges to one clean run.  A failing load does not stop the others;
    all failures are raised together, naming each table.
    """
    steps = {"patients": lambda: publish_patient_split(spark, source_dir, target, concurrency)}
    for kind in INDICATOR_EXTRACTS:
        steps[detail_table(kind)] = lambda k=kind: [publish_detail(spark, source_dir, k, target)]
        steps[rollup_table(kind)] = lambda k=kind: [publish_rollup(spark, source_dir, k, target)]
    steps[SHIFT_TABLE] = lambda: [write_counted(shift_measures(spark, source_dir), target, SHIFT_TABLE)]
    steps["observations"] = lambda: publish_observations(spark, source_dir, target, concurrency)
    step_tables = {"patients": [MASTER_TABLE] + [family_table(p) for p in FAMILY_PREFIXES],
                   "observations": [TANDM_MASTER_TABLE, TANDM_TASK_TABLE]}
    results, errors = run_all(steps, concurrency)
    written: list[tuple[str, int, int]] = [row for name in steps if name in results for row in results[name]]
    failures: dict[str, BaseException] = {}
    for name, err in errors.items():
        if isinstance(err, PublishError):
            written.extend(err.written)
            failures.update(err.failures)
        else:
            for table in step_tables.get(name, [name]):
                failures[table] = err
    if failures:
        raise PublishError(failures, written)
    return written


def warehouse_full_load(spark: SparkSession, source_dir: str, target: Target | None = None) -> DataFrame:
    """Publish all fifteen tables from the six extracts; return ``(table_name, n_rows, n_columns)``."""
    return manifest(spark, load_all(spark, source_dir, _target(spark, source_dir, target)))


def audited_load(spark: SparkSession, source_dir: str, target: Target | None = None) -> DataFrame:
    """Publish all fifteen tables and list every column written, with the rows of its table and its non-null values.

    The extracts may be CSV files with a header, whose text arrives unchanged
    but for empty fields, which are null.
    """
    audited = AuditedTarget(_target(spark, source_dir, target))
    load_all(spark, source_dir, audited)
    rows = [(table, *column) for table, columns in audited.columns.items() for column in columns]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string, n_rows bigint, n_values bigint")


# ---------------------------------------------------------------- reference SQL (DuckDB, over the raw extracts)

#: Diagnosis roll-up: set values grouped by person, name and value, with the largest record id.
DIAGNOSIS_ROLLUP_SQL = """
SELECT patientlinkid, diagnosis_indicator_name, diagnosis_indicator_value, max(patientid) AS patientid
FROM patient_diagnosis
WHERE diagnosis_indicator_value <> 0
GROUP BY ALL
"""

#: Medicine roll-up, as the diagnosis one.
MEDICINE_ROLLUP_SQL = """
SELECT patientlinkid, medicine_indicator_name, medicine_indicator_value, max(patientid) AS patientid
FROM patient_medicine
WHERE medicine_indicator_value <> 0
GROUP BY ALL
"""

#: Immunisation roll-up: the text value must read as a non-zero decimal number after trimming.
IMMUNISATION_ROLLUP_SQL = r"""
SELECT patientlinkid, immunisation_indicator_name, immunisation_indicator_value, max(patientid) AS patientid
FROM patient_immunisation
WHERE regexp_full_match(regexp_replace(immunisation_indicator_value, '^\s+|\s+$', '', 'g'),
                        '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND TRY_CAST(regexp_replace(immunisation_indicator_value, '^\s+|\s+$', '', 'g') AS DOUBLE) <> 0
GROUP BY ALL
"""

#: Detail loads: the extracts unchanged.
DIAGNOSIS_DETAIL_SQL = "SELECT * FROM patient_diagnosis"
MEDICINE_DETAIL_SQL = "SELECT * FROM patient_medicine"
IMMUNISATION_DETAIL_SQL = "SELECT * FROM patient_immunisation"

#: Patient master: keys and every column outside the five families.
PATIENT_MASTER_SQL = r"""
SELECT patientid, patientlinkid, quartername,
       COLUMNS(lambda c: c NOT IN ('patientid', 'patientlinkid', 'quartername')
                    AND NOT regexp_matches(c, '^(diag|imm|mbs|meas|med)_'))
FROM patients
"""

#: One family table per prefix: keys and the family's columns.
PATIENT_DIAG_METRICS_SQL = "SELECT patientid, patientlinkid, quartername, COLUMNS('^diag_') FROM patients"
PATIENT_IMM_METRICS_SQL = "SELECT patientid, patientlinkid, quartername, COLUMNS('^imm_') FROM patients"
PATIENT_MBS_METRICS_SQL = "SELECT patientid, patientlinkid, quartername, COLUMNS('^mbs_') FROM patients"
PATIENT_MEAS_METRICS_SQL = "SELECT patientid, patientlinkid, quartername, COLUMNS('^meas_') FROM patients"
PATIENT_MED_METRICS_SQL = "SELECT patientid, patientlinkid, quartername, COLUMNS('^med_') FROM patients"

#: Resolved shift reports: report date, and each clock time at its latest occurrence at or before R.
SHIFT_MEASURES_SQL = r"""
WITH p AS (
  SELECT *,
    CASE WHEN regexp_full_match(shift_report_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} [AaPp][Mm]')
         THEN try_strptime(shift_report_date, '%d/%m/%Y %I:%M:%S %p') END AS _r,
    CASE WHEN regexp_full_match(start_time, '30/12/1899 \d{1,2}:\d{2}:\d{2} [AaPp][Mm]')
         THEN try_strptime(substr(start_time, 12), '%I:%M:%S %p') END AS _ts,
    CASE WHEN regexp_full_match(end_time, '30/12/1899 \d{1,2}:\d{2}:\d{2} [AaPp][Mm]')
         THEN try_strptime(substr(end_time, 12), '%I:%M:%S %p') END AS _te
  FROM shift_reports
  WHERE shift_report_id IS NOT NULL
), c AS (
  SELECT *, date_trunc('day', _r) + (_ts - date_trunc('day', _ts)) AS _cs,
            date_trunc('day', _r) + (_te - date_trunc('day', _te)) AS _ce
  FROM p
)
SELECT * EXCLUDE (_r, _ts, _te, _cs, _ce),
       CAST(_r AS DATE) AS shift_report_date_converted,
       CAST(CASE WHEN _r < _cs THEN _cs - INTERVAL 1 DAY ELSE _cs END AS TIMESTAMP) AS start_time_converted,
       CAST(CASE WHEN _r < _ce THEN _ce - INTERVAL 1 DAY ELSE _ce END AS TIMESTAMP) AS end_time_converted
FROM c
"""

#: Observation master: ten raw columns and the strictly parsed start and end.
OBSERVATION_MASTER_SQL = r"""
SELECT action, id, start_time, end_time, hour_of_day, duration_sec, duration_hhmmss, observer, observed, location,
  CASE WHEN regexp_full_match(start_time, '\d{4}-[A-Za-z]{3}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN try_strptime(start_time, '%Y-%b-%d %H:%M:%S') END AS start_time_converted,
  CASE WHEN regexp_full_match(end_time, '\d{4}-[A-Za-z]{3}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN try_strptime(end_time, '%Y-%b-%d %H:%M:%S') END AS end_time_converted
FROM observations
"""

#: Observation tasks: the first two parts of the task split on '|'.
OBSERVATION_TASK_SQL = """
SELECT action, id, observer,
       string_split(task, '|')[1] AS primary_task,
       string_split(task, '|')[2] AS secondary_task
FROM observations
"""

#: Manifest of the six patient tables, for an extract with this project's 48 columns.
PATIENT_WIDE_SPLIT_SQL = """
SELECT t.table_name, (SELECT count(*) FROM patients)::BIGINT AS n_rows, t.n_columns::INTEGER AS n_columns
FROM (VALUES ('PATIENT_MASTER', 22), ('PATIENT_DIAG_METRICS', 11), ('PATIENT_IMM_METRICS', 7),
             ('PATIENT_MBS_METRICS', 7), ('PATIENT_MEAS_METRICS', 8), ('PATIENT_MED_METRICS', 8)) t(table_name, n_columns)
"""

#: Manifest of the fifteen published tables, for extracts with this project's columns.
WAREHOUSE_FULL_LOAD_SQL = f"""
WITH n AS (SELECT (SELECT count(*) FROM patients) AS p,
                  (SELECT count(*) FROM patient_diagnosis) AS d,
                  (SELECT count(*) FROM patient_medicine) AS m,
                  (SELECT count(*) FROM patient_immunisation) AS i,
                  (SELECT count(*) FROM shift_reports WHERE shift_report_id IS NOT NULL) AS s,
                  (SELECT count(*) FROM observations) AS o)
SELECT 'PATIENT_MASTER' AS table_name, p AS n_rows, 22 AS n_columns FROM n
UNION ALL SELECT 'PATIENT_DIAG_METRICS', p, 11 FROM n
UNION ALL SELECT 'PATIENT_IMM_METRICS', p, 7 FROM n
UNION ALL SELECT 'PATIENT_MBS_METRICS', p, 7 FROM n
UNION ALL SELECT 'PATIENT_MEAS_METRICS', p, 8 FROM n
UNION ALL SELECT 'PATIENT_MED_METRICS', p, 8 FROM n
UNION ALL SELECT 'PATIENT_DIAGNOSIS', d, 6 FROM n
UNION ALL SELECT 'PATIENT_DIAGNOSIS_AGG', (SELECT count(*) FROM ({DIAGNOSIS_ROLLUP_SQL})), 4 FROM n
UNION ALL SELECT 'PATIENT_MEDICINE', m, 6 FROM n
UNION ALL SELECT 'PATIENT_MEDICINE_AGG', (SELECT count(*) FROM ({MEDICINE_ROLLUP_SQL})), 4 FROM n
UNION ALL SELECT 'PATIENT_IMMUNISATION', i, 6 FROM n
UNION ALL SELECT 'PATIENT_IMMUNISATION_AGG', (SELECT count(*) FROM ({IMMUNISATION_ROLLUP_SQL})), 4 FROM n
UNION ALL SELECT 'SHIFT_MEASURES', s, 26 FROM n
UNION ALL SELECT 'TANDM_MASTER', o, 12 FROM n
UNION ALL SELECT 'TANDM_TASK', o, 5 FROM n
"""
