"""The learned forecast beats the rule-based one, and nothing later than a week's start changes it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stockpulse.operators import demand as DM
from stockpulse.operators import outlook as O
from stockpulse.operators.features import forecast_units
from stockpulse.plans import analytics as A

STARTS = [dt.date(2025, 6, 3) + dt.timedelta(weeks=i) for i in range(5)]


def test_learned_forecasts_beat_the_rules(spark, data_dir):
    for size in ("sf0.001", "sf0.01"):
        history = A.history(spark, f"{data_dir}/{size}")
        learned = A.demand_model(spark, f"{data_dir}/{size}")
        rules = O.as_of_weeks(O.features_by_row(history), "date", "next_date", O.weeks(STARTS[0], STARTS[-1])).select(
            "product", "avg7", "trend", "as_of", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("day")).select(
            "product", F.expr("date_add(as_of, day - 1)").alias("date"), forecast_units(F.col("avg7"), F.col("trend"), F.col("day")).alias("ruled"))
        both = learned.join(rules, ["product", "date"], "full").agg(
            F.count("*"), F.count("forecast_units"), F.count("ruled"), F.count("actual_units"), F.min("forecast_units"),
            F.sum(F.abs(F.col("forecast_units") - F.col("actual_units"))), F.sum(F.abs(F.col("ruled") - F.col("actual_units")))).first()
        assert both[0] == both[1] == both[2] and both[3] > 0 and both[4] >= 0
        assert both[5] < 0.95 * both[6]


def test_later_sales_do_not_change_a_forecast(spark, data_dir):
    history = A.history(spark, f"{data_dir}/sf0.001")
    start, learned_from = STARTS[2], STARTS[2] - dt.timedelta(weeks=DM.LEARNED_WEEKS)

    def forecasts(rows):
        week = DM.forecast_week(DM.daily_samples(rows, learned_from, STARTS[-1]), start)
        return sorted((r["product"], r["date"], r["forecast_units"]) for r in week.collect())

    before = forecasts(history)
    later = F.col("date") >= F.lit(start)
    assert before and before == forecasts(history.withColumn("sales", F.when(later, 1000).otherwise(F.col("sales"))))
    assert before == forecasts(history.where(~later))


def test_without_earlier_weeks_the_last_mean_is_used(spark):
    history = spark.sql("select 'New' product, string(null) category, date'2025-06-02' date, 4L sales")
    got = DM.forecast_week(DM.daily_samples(history, STARTS[0] - dt.timedelta(weeks=1), STARTS[0]), STARTS[0]).collect()
    assert [r["forecast_units"] for r in got] == [4.0] * 7 and {r["actual_units"] for r in got} == {None}
