"""Per-product time-series features of the analysis history.

``product_features`` is the hub: one window (row number from the latest date)
and one grouped aggregate give every per-product statistic the decisions and
scenarios need, unrounded.  Windows count rows, not calendar days, so gaps are
never filled.  Means, slopes and deviations of sales come from integer sums,
so they do not depend on the order rows reach an aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.numeric import round_even

# Day names by Spark's dayofweek number (1 = Sunday).
DAY_NAMES = {1: "Sunday", 2: "Monday", 3: "Tuesday", 4: "Wednesday", 5: "Thursday", 6: "Friday", 7: "Saturday"}
# Weekend and weekday names in alphabetical order; means are summed in this order.
WEEKEND = ["Saturday", "Sunday"]
WEEKDAYS = ["Friday", "Monday", "Thursday", "Tuesday", "Wednesday"]
_DAY_NUMBER = {name: num for num, name in DAY_NAMES.items()}


def with_latest_rank(history: DataFrame) -> DataFrame:
    """Add ``rn`` (1 = latest date) and ``n_rows`` per product."""
    return history.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY product ORDER BY date DESC) AS rn",
        "count(1) OVER (PARTITION BY product) AS n_rows",
    )


def _sample_sd(n: str, s: str, ss: str) -> str:
    """Sample standard deviation from count, sum and sum of squares (NULL for n < 2)."""
    return (f"CASE WHEN {n} > 1 THEN sqrt(CAST(CAST({n} AS DECIMAL(38,0)) * CAST({ss} AS DECIMAL(38,0)) "
            f"- CAST({s} AS DECIMAL(38,0)) * CAST({s} AS DECIMAL(38,0)) AS DOUBLE) "
            f"/ CAST({n} * ({n} - 1) AS DOUBLE)) END")


# Per-product aggregates over the ranked history (rn = 1 is the latest row).
_AGGREGATES = [
    "max(category) AS category",
    "max(CASE WHEN rn = 1 THEN date END) AS last_date",
    "max(CASE WHEN rn = 1 THEN price END) AS current_price",
    "max(CASE WHEN rn = 1 THEN inventory END) AS current_inventory",
    "max(CASE WHEN rn = 1 THEN sales END) AS last_day_sales",
    "min(expiry_date) AS expiry_date",
    "max(n_rows) AS n_rows",
    "sum(sales) AS s_all",
    "sum(sales * sales) AS ss_all",
    "sum(CASE WHEN rn <= 7 THEN sales END) AS s7",
    "count(CASE WHEN rn <= 7 THEN 1 END) AS n7",
    "sum(CASE WHEN rn <= 14 THEN sales END) AS s14",
    "sum(CASE WHEN rn <= 14 THEN rn * sales END) AS w14",
    "count(CASE WHEN rn <= 14 THEN 1 END) AS n14",
    "stddev_pop(CASE WHEN rn <= 7 THEN price END) AS price_sd7",
    "avg(CASE WHEN rn <= 7 THEN price END) AS price_mean7",
    "sum(CASE WHEN rn <= 30 THEN sales END) AS s30",
    "sum(CASE WHEN rn <= 30 THEN sales * sales END) AS ss30",
    "count(CASE WHEN rn <= 30 THEN 1 END) AS n30",
    "sum(CASE WHEN rn <= 30 THEN inventory END) AS inv30",
    "stddev_samp(CASE WHEN rn <= 30 THEN price END) AS price_sd30",
    "avg(CASE WHEN rn <= 30 THEN price END) AS price_mean30",
] + [
    agg
    for k in (7, 30)
    for agg in (
        f"sum(CASE WHEN rn <= {k} THEN sales END) AS new{k}",
        f"sum(CASE WHEN rn > {k} AND rn <= {2 * k} THEN sales END) AS blk{k}",
        f"sum(CASE WHEN rn > n_rows - {k} THEN sales END) AS tail{k}",
    )
] + [
    agg
    for name, num in _DAY_NUMBER.items()
    for agg in (
        f"sum(CASE WHEN dayofweek(date) = {num} THEN sales END) AS s_{name}",
        f"count(CASE WHEN dayofweek(date) = {num} THEN 1 END) AS c_{name}",
    )
]


def _day_mean(d: str) -> str:
    return f"CASE WHEN c_{d} > 0 THEN CAST(s_{d} AS DOUBLE) / c_{d} END"


def _side(days: list[str]) -> tuple[str, str]:
    """Mean of the present day means (summed in the given order) and how many are present."""
    total = " + ".join(f"coalesce(m_{d}, 0.0)" for d in days)
    count = " + ".join(f"CASE WHEN m_{d} IS NULL THEN 0 ELSE 1 END" for d in days)
    return f"CASE WHEN ({count}) > 0 THEN ({total}) / ({count}) END", f"({count})"


def _period(k: int) -> str:
    old = f"(CAST(CASE WHEN n_rows >= {2 * k} THEN blk{k} ELSE tail{k} END AS DOUBLE) / {k}.0)"
    new = f"(CAST(new{k} AS DOUBLE) / {k}.0)"
    return f"CASE WHEN n_rows < {k} OR {old} = 0 THEN 0.0 ELSE ({new} - {old}) / {old} * 100 END"


_MEAN14 = "(CAST(s14 AS DOUBLE) / n14)"
_SLOPE14 = "(CAST(6 * ((n14 + 1) * s14 - 2 * w14) AS DOUBLE) / CAST(n14 * (n14 * n14 - 1) AS DOUBLE))"
_SD_ALL = _sample_sd("n_rows", "s_all", "ss_all")
_MEAN_ALL = "(CAST(s_all AS DOUBLE) / n_rows)"
#: Sales trend in percent per row, coefficient of variation of sales, and spread of prices.
TREND = f"CASE WHEN n14 < 7 OR {_MEAN14} <= 0 THEN 0.0 ELSE {_SLOPE14} / greatest({_MEAN14}, 1.0) * 100 END"
CV = f"CASE WHEN ({_SD_ALL}) > 0 AND {_MEAN_ALL} > 0 THEN ({_SD_ALL}) / {_MEAN_ALL} ELSE 0.0 END"
PRICE_VOLATILITY = "CASE WHEN price_mean7 != 0 THEN price_sd7 / price_mean7 END"


def _derived() -> list[str]:
    mu30 = "(CAST(s30 AS DOUBLE) / n30)"
    sd30 = _sample_sd("n30", "s30", "ss30")
    inv30 = "(CAST(inv30 AS DOUBLE) / n30)"
    we, we_n = _side(WEEKEND)
    wd, wd_n = _side(WEEKDAYS)
    days = sorted(_DAY_NUMBER)
    best = ", ".join(f"CASE WHEN m_{d} IS NOT NULL THEN named_struct('k', -m_{d}, 'd', '{d}') END" for d in days)
    worst = ", ".join(f"CASE WHEN m_{d} IS NOT NULL THEN named_struct('k', m_{d}, 'd', '{d}') END" for d in days)
    return [
        "product", "category", "last_date", "current_price", "current_inventory", "last_day_sales", "expiry_date",
        "n_rows",
        "CAST(s7 AS DOUBLE) / n7 AS avg7",
        f"{TREND} AS trend",
        "n14 AS rows_used",
        f"{CV} AS cv",
        f"{PRICE_VOLATILITY} AS price_volatility",
        f"{mu30} AS mu30",
        f"{sd30} AS sd30",
        "n30",
        f"CASE WHEN {mu30} <= 0 THEN 999.0 ELSE current_inventory / {mu30} END AS days30",
        f"CASE WHEN {mu30} = 0 THEN 0.0 WHEN n30 = 1 AND {mu30} > 0 THEN 1.0 "
        f"ELSE least(1.0, greatest(0.0, 0.5 - 0.2 * ({inv30} - {mu30}) / (({sd30}) + 0.000001))) END AS stockout",
        f"CASE WHEN {mu30} <= 0 THEN 0.0 ELSE ({sd30}) / {mu30} END AS volatility30",
        "CASE WHEN price_mean30 <= 0 THEN 1.0 ELSE 1.0 - price_sd30 / price_mean30 END AS price_stability",
        f"{_period(7)} AS trend_7d",
        f"{_period(30)} AS trend_30d",
        f"least({best}).d AS best_day",
        f"least({worst}).d AS worst_day",
        f"CASE WHEN {we_n} = 0 THEN CAST(NULL AS DOUBLE) WHEN {wd_n} = 0 OR ({wd}) = 0 THEN 0.0 "
        f"ELSE rint((({we}) - ({wd})) / ({wd}) * 100 * 10.0) / 10.0 + 0.0 END AS weekend_lift_pct",
        f"CASE WHEN {we_n} > 0 AND {wd_n} > 0 AND ({we}) > ({wd}) * 1.2D THEN 'Weekend Peak' "
        f"WHEN {we_n} > 0 AND {wd_n} > 0 AND ({we}) < ({wd}) * 0.8D THEN 'Weekday Peak' "
        f"ELSE 'Consistent Daily' END AS pattern",
    ]


_DERIVED = _derived()


def product_features(history: DataFrame) -> DataFrame:
    """One row per product with every unrounded statistic of its history.

    Columns: product, category, last_date, current_price, current_inventory,
    last_day_sales, expiry_date, n_rows, avg7, trend (percent per row),
    rows_used, cv, price_volatility, mu30, sd30, n30, days30, stockout,
    volatility30, price_stability, trend_7d, trend_30d, best_day, worst_day,
    weekend_lift_pct and pattern.  The statistics are written as SQL
    expressions over one ranked window and one grouped aggregate; day means
    are summed in alphabetical day order.
    """
    g = with_latest_rank(history).groupBy("product").agg(*[F.expr(a) for a in _AGGREGATES])
    means = [f"{_day_mean(d)} AS m_{d}" for d in _DAY_NUMBER]
    return g.selectExpr("*", *means).selectExpr(*_DERIVED)


# ---------------------------------------------------------------- projections

def current_metrics(features: DataFrame) -> DataFrame:
    return features.select(
        "product", "last_date", "current_price", "current_inventory", "last_day_sales",
        F.col("avg7").alias("avg_sales_7"),
    )


def demand_trend(features: DataFrame) -> DataFrame:
    return features.select(
        "product", F.col("rows_used").cast("long").alias("rows_used"),
        round_even(F.col("trend"), 1).alias("demand_trend_pct"),
    )


def confidence(features: DataFrame) -> Column:
    return F.greatest(F.lit(0.1), F.lit(1.0) - F.least(F.col("cv"), F.lit(0.5)))


def confidence_tier(conf: Column) -> Column:
    return F.when(conf > 0.7, F.lit("HIGH")).when(conf > 0.4, F.lit("MEDIUM")).otherwise(F.lit("LOW"))


def forecast_confidence(features: DataFrame) -> DataFrame:
    conf = confidence(features)
    return features.select(
        "product", round_even(conf, 2).alias("confidence_score"), confidence_tier(conf).alias("confidence_tier")
    )


def forecast_units(avg7: Column, trend: Column, day: Column) -> Column:
    """max(1, trunc(avg7 * (1 + (trend / 100) * day / 7)))."""
    raw = avg7 * (F.lit(1.0) + (trend / F.lit(100.0)) * day / F.lit(7.0))
    return F.greatest(F.lit(1).cast("long"), raw.cast("long"))


def forecast_demand(features: DataFrame, horizon: int = 7) -> DataFrame:
    """One row per product and future day 1..horizon."""
    day = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("day_index")
    return features.select("product", "avg7", "trend", day).select(
        "product", F.col("day_index").cast("int"), forecast_units(F.col("avg7"), F.col("trend"), F.col("day_index")).alias("units")
    )


def forecast_total(avg7: Column, trend: Column, horizon: int = 7) -> Column:
    """Sum of the daily forecast units over the horizon, without exploding rows."""
    total = None
    for i in range(1, horizon + 1):
        term = forecast_units(avg7, trend, F.lit(i))
        total = term if total is None else total + term
    return total


def forecast_totals(features: DataFrame) -> DataFrame:
    total = forecast_total(F.col("avg7"), F.col("trend"))
    t = round_even(F.col("trend"), 1)
    return features.select(
        "product",
        total.alias("total_units"),
        (total / F.lit(7.0)).alias("daily_mean"),
        F.when(t > 0, F.lit("increasing")).otherwise(F.lit("decreasing")).alias("direction"),
    )


def weekly_seasonality(features: DataFrame) -> DataFrame:
    return features.select("product", "best_day", "worst_day", "weekend_lift_pct", "pattern")


def price_volatility(features: DataFrame) -> DataFrame:
    return features.select("product", round_even(F.col("price_volatility"), 3).alias("price_volatility"))


def period_trend(features: DataFrame) -> DataFrame:
    rows = F.explode(F.array(
        F.struct(F.lit(7).alias("k"), F.col("trend_7d").alias("trend_pct")),
        F.struct(F.lit(30).alias("k"), F.col("trend_30d").alias("trend_pct")),
    )).alias("t")
    return features.select("product", rows).select("product", F.col("t.k").cast("int").alias("k"), F.col("t.trend_pct"))


def stockout_risk(features: DataFrame) -> DataFrame:
    return features.select("product", F.col("stockout").alias("stockout_risk"))


def risk_metrics(features: DataFrame) -> DataFrame:
    return features.select(
        "product",
        F.col("mu30").alias("avg_sales"),
        F.col("volatility30").alias("volatility"),
        F.col("days30").alias("days_of_stock"),
        "price_stability",
        "trend_7d",
        "trend_30d",
        F.col("stockout").alias("stockout_risk"),
    )


def stockout_forecast(features: DataFrame, horizon: int = 30) -> DataFrame:
    """First future day on which cumulative forecast demand exceeds current stock.

    The daily forecast units are folded in one pass over the horizon (an
    array aggregate inside the row, no exploding): ``days_until_stockout`` is
    NULL when stock covers the whole horizon, ``shortfall_units`` is the
    demand over the horizon that current stock cannot meet.
    """
    c = F.col
    start = F.struct(F.lit(0).cast("long").alias("cum"), F.lit(None).cast("int").alias("day"))

    def step(acc: Column, i: Column) -> Column:
        cum = acc["cum"] + forecast_units(c("avg7"), c("trend"), i)
        return F.struct(cum.alias("cum"), F.coalesce(acc["day"], F.when(cum > c("current_inventory"), i)).alias("day"))

    folded = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), start, step)
    return features.select("product", "current_inventory", folded.alias("f")).select(
        "product",
        "current_inventory",
        F.col("f.cum").alias("forecast_units"),
        F.col("f.day").cast("int").alias("days_until_stockout"),
        F.greatest(F.lit(0).cast("long"), F.col("f.cum") - F.col("current_inventory")).alias("shortfall_units"),
    )
