"""Reading the six extracts.

An extract is stored as ``<source_dir>/<table>.parquet``, or else as
``<source_dir>/<table>.csv`` with a header (one file or a folder of part
files).  Reading normalises the headers; Catalyst then prunes columns and
pushes filters into the scan for whatever the job uses.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.headers import normalize_headers
from kerbside.sources.csv import read_csv

PATIENTS = "patients"
DIAGNOSIS = "patient_diagnosis"
MEDICINE = "patient_medicine"
IMMUNISATION = "patient_immunisation"
SHIFT_REPORTS = "shift_reports"
OBSERVATIONS = "observations"

#: The six extracts, in load order.
EXTRACTS = (PATIENTS, DIAGNOSIS, MEDICINE, IMMUNISATION, SHIFT_REPORTS, OBSERVATIONS)

#: Long indicator extracts by kind (the kind prefixes their indicator columns).
INDICATOR_EXTRACTS = {"diagnosis": DIAGNOSIS, "medicine": MEDICINE, "immunisation": IMMUNISATION}


#: Columns of CSV extracts that are numbers, by normalised name; all others are text.
NUMBER_COLUMNS = {
    "bigint": """patientid patientlinkid age shift_report_id id""",
    "double": """alcohol_consumption smoking_1yr_consumption meas_bmi meas_hba1c meas_weightkg rating duration_sec""",
    "int": """smoking_1d_consumption allergy_count gp_count_3mth gp_count_6mth gp_count_12mth other_count_6mth hospital_admits_12m
        diag_chronicdiseaseind diag_mentalhealthind diag_depressionind diag_anxietyind diag_drugabuseind diag_alcoholabuseind
        diag_diabetesind diag_respiratoryind imm_influenza imm_tetanus imm_hepatitisb imm_pneumococcal mbs_healthassessment
        mbs_chroniccareplan mbs_mentalhealthplan mbs_itemtotal12mth meas_systolicbp meas_diastolicbp med_activecount
        med_opioidsubstitution med_antidepressant med_antipsychotic diagnosis_indicator_value medicine_indicator_value staff
        volunteers nursing_consult medical_consult nurse_practitioner_consult allied_health mental_health health_education
        medical_education referrals services patient_conversation service_conversation substance_conversation
        suicide_conversation turned_away hour_of_day""",
}
COLUMN_TYPES = {name: kind for kind, names in NUMBER_COLUMNS.items() for name in names.split()}


def extract_path(source_dir: str, table: str, kind: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{table}.{kind}"


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """An extract with its headers exactly as stored; CSV columns have the types of :data:`COLUMN_TYPES`."""
    try:
        return spark.read.parquet(extract_path(source_dir, table))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return read_csv(spark, extract_path(source_dir, table, "csv"), types=COLUMN_TYPES)


def read_extract(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """An extract with normalised headers."""
    return normalize_headers(read_raw(spark, source_dir, table))
