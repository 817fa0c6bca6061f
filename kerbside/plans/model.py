"""Chronic-disease risk model: learn the flag on earlier quarters, score the latest two.

A Spark ML pipeline (imputation, one-hot encoding of the categorical
attributes, logistic regression) is fitted on distinct records of quarters
before the scoring window, saved, and applied to the window's records.
Fitting and scoring are distributed; only model coefficients reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark import StorageLevel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators.profiling import is_numeric
from kerbside.plans.common import default_target
from kerbside.session import output_root
from kerbside.sources.extracts import PATIENTS, read_extract
from kerbside.sources.targets import Target, write_table

#: Published table of scores.
SCORE_TABLE = "CHRONIC_DISEASE_RISK"
LABEL = "diag_chronicdiseaseind"
#: Columns never used as features: the label, identifiers and free references.
EXCLUDED = (LABEL, "patientid", "patientlinkid", "medicare_no", "archive_ref", "quartername")
#: Quarters scored; earlier quarters are trained on.
SCORE_QUARTERS = ("2021 Q1", "2021 Q2")


def risk_pipeline(df: DataFrame, label: str = LABEL, excluded: Sequence[str] = EXCLUDED) -> Pipeline:
    """Imputed numeric features, one-hot categorical features and a logistic regression."""
    types = dict(df.dtypes)
    features = [c for c in df.columns if c not in excluded]
    numeric = [c for c in features if is_numeric(types[c])]
    text = [c for c in features if types[c] == "string"]
    stages = []
    imputed = [f"{c}__imp" for c in numeric]
    if numeric:
        stages.append(Imputer(inputCols=numeric, outputCols=imputed, strategy="median"))
    indexed = [f"{c}__idx" for c in text]
    onehot = [f"{c}__oh" for c in text]
    if text:
        stages.append(StringIndexer(inputCols=text, outputCols=indexed, handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=imputed + onehot, outputCol="_features", handleInvalid="keep"))
    # Features are standardised inside the regression.
    stages.append(LogisticRegression(featuresCol="_features", labelCol="_label", regParam=0.01, maxIter=30))
    return Pipeline(stages=stages)


def _prepared(df: DataFrame, label: str, excluded: Sequence[str] = EXCLUDED) -> DataFrame:
    numeric = [c for c, t in df.dtypes if is_numeric(t) and c not in excluded]
    # Imputer needs floating inputs; the label becomes a double 0/1.
    return df.withColumns({c: F.col(c).cast("double") for c in numeric}).withColumn(
        "_label", (F.col(label) != 0).cast("double"))


def fit_and_score(patients: DataFrame, model_path: str | None = None, label: str = LABEL,
                  score_quarters: Sequence[str] = SCORE_QUARTERS) -> DataFrame:
    """Fit on quarters before the first scored one and return ``(patientid, score)`` for the scored ones.

    The de-duplicated training rows are persisted while the pipeline is
    fitted, since every stage and optimiser iteration passes over them.
    """
    distinct = patients.dropDuplicates().where(F.col(label).isNotNull())
    data = _prepared(distinct, label)
    first = min(score_quarters)
    train = data.where(F.col("quartername").isNotNull() & (F.col("quartername") < first))
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = risk_pipeline(patients, label).fit(train)
    finally:
        train.unpersist()
    if model_path:
        model.write().overwrite().save(model_path)
        model = PipelineModel.load(model_path)
    scored = model.transform(data.where(F.col("quartername").isin(*score_quarters)))
    return (scored.select("patientid", vector_to_array("probability")[1].alias("score"))
                  .groupBy("patientid").agg(F.max("score").alias("score")))


def chronic_disease_risk_model(spark: SparkSession, source_dir: str, target: Target | None = None) -> DataFrame:
    """Publish scores of the chronic-disease flag for records of the latest two quarters, and save the model; return the table."""
    target = target or default_target(spark, source_dir)
    scope = source_dir.rstrip("/").rsplit("/", 1)[-1]
    path = f"{output_root(spark)}/models/{scope}/chronic_disease_risk"
    write_table(fit_and_score(read_extract(spark, source_dir, PATIENTS), path), target, SCORE_TABLE)
    return target.read(spark, SCORE_TABLE)
