"""The risk model ranks the latest quarters' records well (area under the ROC curve)."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from kerbside.plans.model import chronic_disease_risk_model
from kerbside.sources.extracts import read_extract


def test_auc_on_latest_quarters(spark, sf001):
    scores = chronic_disease_risk_model(spark, sf001)
    labels = (read_extract(spark, sf001, "patients")
              .select("patientid", F.col("diag_chronicdiseaseind").cast("double").alias("label"))
              .dropDuplicates(["patientid"]))
    joined = scores.join(labels, "patientid")
    assert scores.count() == scores.select("patientid").distinct().count() >= 500
    assert joined.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined)
    assert auc >= 0.68
