"""Store-level reports over the product decision listing.

Reports that return one row combine global aggregates (merged from one
partial row per task) with top-k lists (a per-task top-k, then a final
merge), so no step gathers the whole catalog in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stock_value() -> Column:
    """Stock times price per product, fixed to 10 decimals so sums are exact and order-free."""
    return (F.col("current_inventory") * F.col("current_price")).cast("decimal(38,10)")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def first_names(summary: DataFrame, level: str, k: int = 10) -> Column:
    """First ``k`` product names of a risk class in code-point order, as a scalar subquery."""
    top = summary.where(F.col("risk_level") == level).select("product").orderBy("product").limit(k)
    return top.agg(F.coalesce(F.array_sort(F.collect_list("product")), F.array().cast("array<string>"))).scalar()


def insights_summary(summary: DataFrame) -> DataFrame:
    c = F.col("risk_level")
    counts = summary.agg(
        F.count(F.lit(1)).alias("total_products"),
        _count_if(c == "HIGH_RISK").alias("high_risk_count"),
        _count_if(c == "OPPORTUNITY").alias("opportunity_count"),
    )
    return counts.select(
        "total_products", "high_risk_count", "opportunity_count",
        first_names(summary, "HIGH_RISK").alias("high_risk_names"),
        first_names(summary, "OPPORTUNITY").alias("opportunity_names"),
    )


def store_health(summary: DataFrame) -> DataFrame:
    level, action = F.col("risk_level"), F.col("pricing_action")
    g = summary.agg(
        F.count(F.lit(1)).alias("total_products"),
        _count_if(level == "HIGH_RISK").alias("high_risk"),
        _count_if(level == "OPPORTUNITY").alias("opportunities"),
        _count_if(action == "INCREASE").alias("price_rises"),
        _count_if(action == "DECREASE").alias("price_cuts"),
        _count_if(F.col("pattern") == "Weekend Peak").alias("weekend_peaks"),
    )
    hr, op = F.col("high_risk"), F.col("opportunities")
    headline = F.when(hr > op, F.lit("warning")).when(op > hr, F.lit("positive")).otherwise(F.lit("neutral"))
    return g.select(
        "total_products", "high_risk", "opportunities", (F.col("total_products") - hr - op).alias("healthy"),
        "price_rises", "price_cuts", "weekend_peaks", headline.alias("headline"),
    )


def products_by_risk(summary: DataFrame, level: str) -> DataFrame:
    return summary.where(F.col("risk_level") == level).select(
        "product", "days_of_stock", "demand_trend_pct", "risk_rule"
    )


def _top_names(summary: DataFrame, order: list[Column], key: Column, k: int) -> Column:
    top = summary.select("product", key.alias("_k")).orderBy(*order).limit(k)
    ordered = F.array_sort(F.collect_list(F.struct(F.col("_k"), F.col("product"))))
    return top.agg(F.coalesce(F.transform(ordered, lambda x: x["product"]), F.array().cast("array<string>"))).scalar()


def dashboard_metrics(summary: DataFrame, k: int = 5) -> DataFrame:
    level = F.col("risk_level")
    value = stock_value()
    demand = F.col("avg_daily_sales") > 0
    g = summary.agg(
        _count_if(level == "HIGH_RISK").alias("high_risk"),
        _count_if(level == "MEDIUM_RISK").alias("medium_risk"),
        _count_if(level == "OPPORTUNITY").alias("opportunity"),
        _count_if(level == "STABLE").alias("stable"),
        F.sum(value).cast("double").alias("inventory_value"),
        F.sum(F.when(demand, F.col("days_of_stock").cast("decimal(20,1)"))).alias("_days_sum"),
        _count_if(demand).alias("_days_n"),
        _count_if(F.col("expiry_risk") != "NONE").alias("expiring_soon"),
    )
    t = F.col("demand_trend_pct")
    growing = _top_names(summary, [t.desc(), F.col("product")], -t, k)
    declining = _top_names(summary, [t.asc(), F.col("product")], t, k)
    return g.select(
        "high_risk", "medium_risk", "opportunity", "stable",
        F.coalesce(F.col("inventory_value"), F.lit(0.0)).alias("inventory_value"),
        F.when(F.col("_days_n") > 0, F.col("_days_sum").cast("double") / F.col("_days_n")).alias("avg_days_of_stock"),
        "expiring_soon",
        growing.alias("top_growing"),
        declining.alias("top_declining"),
    )


def category_risk_rollup(summary: DataFrame) -> DataFrame:
    value = stock_value()
    return summary.groupBy("category", "risk_level").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("current_inventory").alias("stock_units"),
        F.sum(value).cast("double").alias("stock_value"),
    )


def expiry_clearance_list(summary: DataFrame) -> DataFrame:
    return summary.where(F.col("expiry_risk").isin("CRITICAL", "HIGH") & (F.col("current_inventory") > 0)).select(
        "product",
        F.col("days_to_expiry").cast("int"),
        "current_inventory",
        (F.col("current_inventory") * F.col("current_price")).alias("stock_value"),
        "suggested_price",
        "risk_level",
    )
