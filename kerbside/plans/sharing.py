"""Patient data prepared for people outside the service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.text import is_linked, site_key
from kerbside.operators.columns import project_family, reshape
from kerbside.plans.common import default_target
from kerbside.sources.extracts import PATIENTS, read_extract
from kerbside.sources.targets import Target, write_table

#: Published table of released records.
ANONYMOUS_TABLE = "PATIENT_ANONYMOUS"
#: What a stranger may know of a person: released in coarse form, and only if enough persons share all of it.
TRAITS = ("age_from", "gender", "atsi_status")


def anonymous_records(patients: DataFrame, persons: int = 5) -> DataFrame:
    """Traits and diagnosis flags of the records whose traits at least ``persons`` distinct persons share.

    ``age_from`` is the age rounded down to tens; the texts lose surrounding
    spaces and capitals.  A missing trait is a value like any other.  Records of
    one link id are one person; a record without one is a person of its own.
    Exact copies count once, and records that look alike each keep their row.

    Persons are counted per combination of traits before anything is joined, so
    a combination that most records share is reduced where it is read.
    """
    linked = is_linked("patientlinkid")
    person = F.struct(F.when(linked, F.col("patientlinkid")).alias("link"), F.when(~F.coalesce(linked, F.lit(False)), F.col("patientid")).alias("record"))
    records = reshape(
        patients.distinct(),
        derive={"age_from": (F.floor(F.col("age") / 10) * 10).cast("long"), "gender": site_key("gender"),
                "atsi_status": site_key("atsi_status"), "_person": person},
        drop=("patientid", "patientlinkid", "quartername"))
    shared = records.select(*TRAITS, "_person").distinct().groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("_persons"))
    shared = shared.where(F.col("_persons") >= persons).select(*(F.col(t).alias(f"_{t}") for t in TRAITS))
    same = F.lit(True)
    for trait in TRAITS:
        same = same & F.col(trait).eqNullSafe(F.col(f"_{trait}"))
    return project_family(records.join(shared, same, "left_semi"), "diag_", keys=TRAITS)


def patient_anonymous_release(spark: SparkSession, source_dir: str, target: Target | None = None, persons: int = 5) -> DataFrame:
    """Publish patient flags without identifiers, and without records whose traits too few persons share."""
    target = target or default_target(spark, source_dir)
    write_table(anonymous_records(read_extract(spark, source_dir, PATIENTS), persons), target, ANONYMOUS_TABLE)
    return target.read(spark, ANONYMOUS_TABLE)


#: Reference SQL (DuckDB): records whose three traits at least five distinct persons share.
PATIENT_ANONYMOUS_RELEASE_SQL = """
WITH r AS (
  SELECT DISTINCT *, CAST(floor(age / 10.0) * 10 AS BIGINT) AS age_from, lower(trim(gender)) AS g, lower(trim(atsi_status)) AS a,
         CASE WHEN patientlinkid IS NULL OR patientlinkid = 999 THEN 'r' || patientid ELSE 'p' || patientlinkid END AS person
  FROM patients),
n AS (SELECT age_from, g, a FROM r GROUP BY ALL HAVING count(DISTINCT person) >= 5)
SELECT r.age_from, r.g AS gender, r.a AS atsi_status, diag_chronicdiseaseind, diag_mentalhealthind, diag_depressionind, diag_anxietyind,
       diag_drugabuseind, diag_alcoholabuseind, diag_diabetesind, diag_respiratoryind
FROM r JOIN n ON r.age_from IS NOT DISTINCT FROM n.age_from AND r.g IS NOT DISTINCT FROM n.g AND r.a IS NOT DISTINCT FROM n.a
"""
