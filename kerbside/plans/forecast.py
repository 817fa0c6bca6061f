"""Forecast of the people that a coming shift will turn away, from its plan.

A Poisson regression learns from past shifts.  It knows a shift's site, weekday,
clock times and crew, and nothing that is reported later.  A site enters by its
past rate, drawn towards the rate of all sites where it has few shifts, so a new
site has a forecast and any number of sites keeps the model small.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.times import parse_clock_seconds
from kerbside.plans.common import default_target
from kerbside.plans.shifts import current_shifts
from kerbside.session import materialize, output_root
from kerbside.sources.targets import Target, write_table

#: Published table of forecasts, and the first day forecast.
FORECAST_TABLE, FIRST_DAY = "TURNED_AWAY_FORECAST", "2021-01-01"
#: Shifts of the overall rate that a site's own shifts are averaged with.
PRIOR_SHIFTS = 20
CREW = ("staff", "volunteers")


def shift_plans(shifts: DataFrame) -> DataFrame:
    """What is known of each shift when it is planned, as numbers, beside its site and its result."""
    start, end = parse_clock_seconds("start_time"), parse_clock_seconds("end_time")
    days = [(F.weekday("start_time_converted") == d).cast("double").alias(f"weekday_{d}") for d in range(6)]
    return shifts.select(
        "shift_report_id", "site", "start_time_converted", "turned_away",
        *(F.greatest(F.col(c), F.lit(0)).cast("double").alias(c) for c in CREW), *days,
        (start / 3600).alias("start_hour"), (F.pmod(end - start, F.lit(86400)) / 3600).alias("hours"))


def site_rates(past: DataFrame) -> DataFrame:
    """``(site, rate)`` with the logarithm of each site's smoothed mean; the row of all sites together has ``every``."""
    totals = past.groupBy("site").agg(F.sum("turned_away").alias("total"), F.count(F.lit(1)).alias("n"))
    mean = totals.agg(F.greatest(F.sum("total") / F.sum("n"), F.lit(1e-6)).alias("mean"))
    rates = totals.crossJoin(F.broadcast(mean)).select(
        "site", F.lit(False).alias("every"), F.log((F.col("total") + PRIOR_SHIFTS * F.col("mean")) / (F.col("n") + PRIOR_SHIFTS)).alias("rate"))
    return rates.union(mean.select(F.lit(None).cast("string"), F.lit(True), F.log("mean")))


def with_rates(plans: DataFrame, rates: DataFrame) -> DataFrame:
    """Plans with the rate of their site, or of all sites where the site is new."""
    own = rates.where("not every").select(F.col("site").alias("_site"), F.col("rate").alias("_rate"))
    overall = rates.where("every").select(F.col("rate").alias("_overall"))
    return (plans.join(own, F.col("site").eqNullSafe(F.col("_site")), "left").crossJoin(F.broadcast(overall))
                 .withColumn("site_rate", F.coalesce("_rate", "_overall")).drop("_site", "_rate", "_overall"))


def fit_forecast(past: DataFrame, path: str) -> None:
    """Learn from shifts with results, and save the regression and the sites' rates under ``path``."""
    site_rates(past).write.mode("overwrite").parquet(f"{path}/site_rates")
    train = materialize(with_rates(past, past.sparkSession.read.parquet(f"{path}/site_rates")))
    gaps = [*CREW, "start_hour", "hours"]
    # A column without any value can't be imputed and says nothing.
    known = train.agg(*(F.count(c).alias(c) for c in gaps)).first()
    gaps = [c for c in gaps if known[c]]
    filled = [f"{c}_filled" for c in gaps]
    features = ["site_rate", *(f"weekday_{d}" for d in range(6)), *filled]
    stages = [Imputer(inputCols=gaps, outputCols=filled)] if gaps else []
    stages += [VectorAssembler(inputCols=features, outputCol="features"),
               GeneralizedLinearRegression(family="poisson", link="log", labelCol="turned_away", predictionCol="expected_turned_away", regParam=0.01)]
    Pipeline(stages=stages).fit(train).write().overwrite().save(f"{path}/regression")


def forecast(plans: DataFrame, path: str) -> DataFrame:
    """``(shift_report_id, expected_turned_away)`` of planned shifts by the model saved under ``path``."""
    rates = plans.sparkSession.read.parquet(f"{path}/site_rates")
    scored = PipelineModel.load(f"{path}/regression").transform(with_rates(plans.drop("turned_away"), rates))
    return scored.select("shift_report_id", "expected_turned_away")


def turned_away_forecast(spark: SparkSession, source_dir: str, target: Target | None = None, first_day: str = FIRST_DAY) -> DataFrame:
    """Forecast people turned away for every shift from ``first_day`` on, learning from earlier ones; return the written table.

    The model is saved too.  Without earlier shifts there is nothing to learn from, which is an error.
    """
    target = target or default_target(spark, source_dir)
    path = f"{output_root(spark)}/models/{source_dir.rstrip('/').rsplit('/', 1)[-1]}/turned_away"
    plans = materialize(shift_plans(current_shifts(spark, source_dir)))
    coming = F.col("start_time_converted") >= F.lit(first_day).cast("timestamp_ntz")
    past = plans.where(~coming & F.col("turned_away").isNotNull())
    if past.isEmpty():
        raise ValueError(f"no shift before {first_day} reports how many people it turned away")
    fit_forecast(past, path)
    write_table(forecast(plans.where(coming), path), target, FORECAST_TABLE)
    return target.read(spark, FORECAST_TABLE)
