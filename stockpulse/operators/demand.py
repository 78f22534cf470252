"""A demand model learned from the sales of all products.

Sales of a day are a weighted sum of the product's mean sales over its last 7, 28 and 56 rows, times how its
category sells on that day of the week.  One set of weights holds for all products, so a product with a
short history is forecast as well as others.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.operators.outlook import as_of_weeks, weeks

#: Rows behind each mean, and weeks before a forecast that the model learns from.
LEVELS, LEARNED_WEEKS = (7, 28, 56), 8
_MEANS = [f"mean{n}" for n in LEVELS]


def daily_samples(history: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per product and date of the weeks that start from ``first`` to ``last``: what was known at the start, and the sales."""
    order = Window.partitionBy("product").orderBy("date")
    known = history.select(
        "product", F.coalesce("category", F.lit("")).alias("category"), F.col("date").alias("known_date"), F.lead("date").over(order).alias("next_date"),
        *[F.avg("sales").over(order.rowsBetween(1 - n, 0)).alias(name) for n, name in zip(LEVELS, _MEANS)])
    starts = as_of_weeks(known, "known_date", "next_date", weeks(first, last))
    days = starts.select("product", "category", "as_of", *_MEANS, F.explode(F.expr("sequence(as_of, date_add(as_of, 6))")).alias("date"))
    return days.join(history.select("product", "date", F.col("sales").alias("actual_units")), ["product", "date"], "left")


def forecast_week(samples: DataFrame, start: dt.date) -> DataFrame:
    """Forecasts for the week from ``start``, by a model that sees only days before it.

    With too few earlier sales to learn from, the forecast is the mean of the last rows.
    """
    past = samples.where(F.col("as_of").between(start - dt.timedelta(weeks=LEARNED_WEEKS), start - dt.timedelta(days=1)) & F.col("actual_units").isNotNull())
    by_day = past.groupBy("category", F.dayofweek("date").alias("weekday")).agg(F.sum("actual_units").alias("sold"), F.count("*").alias("days"))
    category = Window.partitionBy("category")
    rhythm = by_day.select("category", "weekday", F.expr("sold / days").alias("mean"), (F.sum("sold").over(category) / F.sum("days").over(category)).alias("usual")).select(
        "category", "weekday", F.when(F.col("usual") > 0, F.col("mean") / F.col("usual")).alias("rhythm"))

    def placed(rows: DataFrame) -> DataFrame:
        timed = rows.withColumn("weekday", F.dayofweek("date")).join(rhythm, ["category", "weekday"], "left")
        return timed.withColumns({name: F.col(name) * F.coalesce("rhythm", F.lit(1.0)) for name in _MEANS})

    # Sales of a product vary about as much as their mean, so rows of large sellers weigh less.
    training = VectorAssembler(inputCols=_MEANS, outputCol="known").transform(
        placed(past).withColumn("weight", 1 / (1 + F.col(_MEANS[-1]))))
    weights = [1.0] + [0.0] * (len(LEVELS) - 1)
    if not training.where("actual_units > 0").isEmpty():
        fitted = LinearRegression(featuresCol="known", labelCol="actual_units", weightCol="weight", fitIntercept=False, solver="normal", regParam=0.001)
        # Rounded, so that the order in which tasks end cannot change a forecast.
        weights = [round(float(w), 6) for w in fitted.fit(training).coefficients]
    total = reduce(lambda a, b: a + b, [F.lit(w) * F.col(name) for w, name in zip(weights, _MEANS)])
    return placed(samples.where(F.col("as_of") == F.lit(start))).select(
        "product", "date", F.greatest(F.lit(0.0), total).alias("forecast_units"), "actual_units")


def demand_model(samples: DataFrame, starts: list[dt.date]) -> DataFrame:
    """Forecasts of the weeks that begin at ``starts``, each by a model of its own."""
    return reduce(DataFrame.unionByName, [forecast_week(samples, start) for start in starts])
