"""The same figures at every past date: forecast accuracy and the listing week by week.

``features_by_row`` gives each history row the statistics its product had when that row was
the latest one.  All come from windows that end at the row, so nothing later is read and the
history is not copied per date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.numeric import round_even
from stockpulse.operators.features import CV, PRICE_VOLATILITY, TREND

HORIZON = 7


def features_by_row(history: DataFrame) -> DataFrame:
    """``product``, ``date``, ``next_date`` and the statistics behind forecasts, risk and prices as of each row."""
    order = Window.partitionBy("product").orderBy("date")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    last7, last14 = order.rowsBetween(-6, 0), order.rowsBetween(-13, 0)
    placed = history.select("product", "category", "date", "sales", "inventory", "price", F.row_number().over(order).cast("long").alias("place"))
    sums = placed.select(
        "*",
        F.lead("date").over(order).alias("next_date"),
        F.col("place").alias("n_rows"),
        F.sum("sales").over(so_far).alias("s_all"),
        F.sum(F.col("sales") * F.col("sales")).over(so_far).alias("ss_all"),
        F.sum("sales").over(last7).alias("s7"),
        F.count("*").over(last7).alias("n7"),
        F.sum("sales").over(last14).alias("s14"),
        # Rows count back from the latest, which is number 1.
        ((F.col("place") + 1) * F.sum("sales").over(last14) - F.sum(F.col("place") * F.col("sales")).over(last14)).alias("w14"),
        F.count("*").over(last14).alias("n14"),
        F.stddev_pop("price").over(last7).alias("price_sd7"),
        F.avg("price").over(last7).alias("price_mean7"),
        F.collect_list("sales").over(order.rowsBetween(1, HORIZON)).alias("following"),
    )
    return sums.selectExpr(
        "product", "category", "date", "next_date", "sales", "price AS current_price", "inventory AS current_inventory",
        "CAST(s7 AS DOUBLE) / n7 AS avg7", f"{TREND} AS trend", f"{CV} AS cv", f"{PRICE_VOLATILITY} AS price_volatility",
        "s7", "n7", "s14", "w14", "n14", "following")


def exact_forecast(day: str) -> str:
    """Forecast units ``day`` rows ahead, as SQL on whole numbers, so that no unit is lost to rounding.

    The forecast is ``s7 / n7 * (1 + slope / max(mean, 1) * day / 7)``, brought to one fraction.
    """
    whole = "CAST({} AS DECIMAL(38,0))"
    below = f"{whole.format('7 * (n14 * n14 - 1)')} * greatest(s14, n14)"
    rise = f"{whole.format(f'6 * {day}')} * ((n14 + 1) * s14 - 2 * w14)"
    return (f"greatest(1L, CASE WHEN n14 < 7 OR s14 <= 0 THEN s7 div n7 "
            f"ELSE (s7 * ({below} + {rise})) div (n7 * {below}) END)")


def forecast_backtest(history: DataFrame) -> DataFrame:
    """Per product, the seven-day forecast against what sold, from every row that seven more follow.

    ``naive_abs_error`` is the error of repeating the row's own sales.  A product without such a row
    has 0 ``forecasts`` and no errors.
    """
    rows = features_by_row(history).withColumn("units", F.expr(
        f"IF(size(following) = {HORIZON}, transform(sequence(1L, {HORIZON}L), d -> {exact_forecast('d')}), NULL)"))

    def total(values: str) -> Column:
        return F.expr(f"sum(IF(units IS NULL, NULL, aggregate({values}, 0L, (a, x) -> a + x)))")

    sums = rows.groupBy("product").agg(
        (F.count("units") * HORIZON).alias("forecasts"),
        total("units").alias("forecast"),
        total("following").alias("actual"),
        total("zip_with(units, following, (u, f) -> abs(u - f))").alias("error"),
        total("transform(following, f -> abs(sales - f))").alias("naive"),
    )

    def mean(name: str) -> Column:
        return F.when(F.col("forecasts") > 0, F.col(name).cast("double") / F.col("forecasts"))

    return sums.select("product", "forecasts", mean("forecast").alias("mean_forecast"), mean("actual").alias("mean_actual"),
                       mean("error").alias("mean_abs_error"), mean("naive").alias("naive_abs_error"))


def weeks(first: dt.date, last: dt.date) -> str:
    """SQL for the dates from ``first`` to ``last``, seven days apart."""
    return f"sequence(DATE'{first}', DATE'{last}', INTERVAL 7 DAYS)"


def as_of_weeks(rows: DataFrame, date: str, next_date: str, dates: str) -> DataFrame:
    """Each row at those of ``dates`` on which it is the latest row dated before them."""
    return rows.withColumn("as_of", F.explode(F.expr(
        f"filter({dates}, d -> d > {date} AND ({next_date} IS NULL OR d <= {next_date}))")))


def expiry_by_week(batches: DataFrame, dates: str) -> DataFrame:
    """``product``, ``as_of`` and the earliest expiry among batches entered before that date."""
    entered = batches.withColumn("since", F.expr(f"get(filter({dates}, d -> d > entry_date), 0)")).filter("since IS NOT NULL")
    earliest = entered.groupBy(F.col("product_name").alias("product"), "since").agg(F.min("expiry_date").alias("expiry_date"))
    return earliest.withColumn("as_of", F.explode(F.expr(f"filter({dates}, d -> d >= since)"))).groupBy(
        "product", "as_of").agg(F.min("expiry_date").alias("expiry_date"))


def quotes_by_week(quotes: DataFrame, dates: str) -> DataFrame:
    """Competitor quotes with ``as_of``: each competitor's latest priced quote before each of ``dates``."""
    priced = quotes.filter("price IS NOT NULL").groupBy("product_name", "competitor", "quote_date").agg(F.max("price").alias("price"))
    order = Window.partitionBy("product_name", "competitor").orderBy("quote_date")
    return as_of_weeks(priced.withColumn("next_quote", F.lead("quote_date").over(order)), "quote_date", "next_quote", dates)


def unsold_stock(stock: DataFrame, as_of: dt.date, *keys: str) -> DataFrame:
    """Add ``unsold``: what each non-empty batch leaves at its expiry when its group of ``keys`` sells ``q`` units a day.

    Batches sell one after the other, those without an expiry first.  In units sold, a batch that
    expires after ``l`` days closes at ``e = q * l``.  With ``a`` the running quantity of the batches
    that still sell, sales have come to ``a + min(n, min(e - a))`` after a batch, where ``n`` is the
    stock without an expiry.
    """
    group = Window.partitionBy(*keys)
    order = group.orderBy(F.col("expiry_date").asc_nulls_first(), "batch_id")
    upto, before = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(Window.unboundedPreceding, -1)
    lasting = F.coalesce(F.sum(F.when(F.col("expiry_date").isNull(), F.col("quantity"))).over(group), F.lit(0)).cast("double")
    closes = F.greatest(F.datediff("expiry_date", F.lit(as_of)), F.lit(0)) * F.col("q")
    ready = stock.withColumns({"n": lasting, "e": closes}).withColumn("sells", F.expr("e > n"))
    placed = ready.withColumn("a", F.sum(F.expr("IF(sells, quantity, 0)")).over(upto))
    low = placed.withColumn("slack", F.expr("IF(sells, e - a, NULL)")).withColumns({
        "low": F.min("slack").over(upto), "low_before": F.min("slack").over(before)})
    return low.withColumn("unsold", F.expr("""CASE WHEN q IS NULL THEN NULL WHEN expiry_date IS NULL THEN 0D WHEN NOT sells THEN CAST(quantity AS DOUBLE)
        ELSE greatest(0D, least(n, coalesce(low_before, n)) - least(n, low)) END""")).drop("n", "e", "sells", "a", "slack", "low", "low_before")


def expiry_waste(batches: DataFrame, baseline: DataFrame, as_of: dt.date) -> DataFrame:
    """Units of each non-empty batch that expire unsold at the present rate of sale, and their value.

    ``baseline`` has ``product``, price ``p`` and daily sales ``q``.
    """
    stock = batches.filter("quantity > 0").join(baseline.select(F.col("product").alias("product_name"), "p", "q"), "product_name", "left")
    return unsold_stock(stock, as_of, "product_name").withColumn("unsold_units", round_even(F.col("unsold"), 2)).select(
        "batch_id", "product_name", "expiry_date", "quantity", "unsold_units", (F.col("unsold_units") * F.col("p")).alias("loss_value"))
