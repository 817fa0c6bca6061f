"""The forecast ranks coming shifts well, adds up, and uses nothing reported after planning."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from kerbside.plans.forecast import fit_forecast, forecast, shift_plans, turned_away_forecast
from kerbside.plans.shifts import current_shifts


def test_coming_shifts(spark, sf01):
    found = turned_away_forecast(spark, sf01)
    coming = current_shifts(spark, sf01).where("start_time_converted >= '2021-01-01'")
    both = coming.join(found, "shift_report_id").where("turned_away is not null").cache()
    assert found.count() == coming.count() and found.where("expected_turned_away >= 0").count() == coming.count()
    ranked = both.select("expected_turned_away", (F.col("turned_away") > 0).cast("double").alias("label"))
    assert BinaryClassificationEvaluator(rawPredictionCol="expected_turned_away").evaluate(ranked) >= 0.66
    expected, real = both.agg(F.sum("expected_turned_away"), F.sum("turned_away")).first()
    assert both.count() >= 1000 and abs(expected - real) < 0.3 * real


def test_new_sites_and_missing_plans(spark, scratch, sf001):
    """Made-up shifts at an unknown site, without a crew or readable times; what they report changes nothing."""
    shifts = current_shifts(spark, sf001)
    path = f"{scratch}/forecast"
    fit_forecast(shift_plans(shifts.where("start_time_converted < '2021-01-01' and turned_away is not null")), path)
    shift = shifts.orderBy("shift_report_id").limit(1)
    odd = shift.withColumns({"site": F.lit("elsewhere"), "staff": F.lit(None).cast("int"), "volunteers": F.lit(None).cast("int"), "end_time": F.lit("late")})
    reported = odd.withColumns({"turned_away": F.lit(99), "rating": F.lit(1.0), "comments": F.lit("full"), "nursing_consult": F.lit(50)})
    found = [forecast(shift_plans(rows), path).first().expected_turned_away for rows in (odd, reported)]
    assert found[0] == found[1] > 0
