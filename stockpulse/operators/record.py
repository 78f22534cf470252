"""The full analysis record: one row per product with every analysis nested.

The record gathers the per-product results (metrics, forecast, inventory
risk, pricing, seasonality, competition, related products and the
recommended action) into struct columns, so a caller reads one row per
product instead of joining a dozen tables.  ``model="scores"`` replaces the
rule-based risk level with the additive scores and reprices with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.numeric import round_even
from stockpulse.operators import decisions as D
from stockpulse.operators import features as FT
from stockpulse.operators import market as M


def analyze_products(decided: DataFrame, quotes: DataFrame | None, baskets: DataFrame | None,
                     model: str = "rules", horizon: int = 7) -> DataFrame:
    """Nested decision record per product (see module docstring)."""
    if model not in ("rules", "scores"):
        raise ValueError("model must be 'rules' or 'scores'")
    c = F.col
    df = D.with_scores(decided)
    if quotes is not None:
        df = M.with_market(df, quotes)
    else:
        df = df.withColumn("competitor_count", F.lit(None).cast("long")).withColumn(
            "market", F.lit(None).cast("double")).withColumn("price_gap", F.lit(None).cast("double"))
    if baskets is not None:
        rel = M.related_products(baskets).groupBy("product").agg(
            F.array_sort(F.collect_list(F.struct("rank", "related_product", "shared_baskets"))).alias("related")
        )
        df = df.join(rel, "product", "left")
    else:
        df = df.withColumn("related", F.lit(None).cast("array<struct<rank:int,related_product:string,shared_baskets:bigint>>"))

    conf = FT.confidence(df)
    days = F.transform(F.sequence(F.lit(1), F.lit(horizon)), lambda i: FT.forecast_units(c("avg7"), c("trend"), i))
    if model == "scores":
        d30 = round_even(c("days30"), 1)
        rule = D.pricing_rule(c("score_category"), d30, c("demand_trend_pct"), c("price_volatility"))
        level, risk_days, risk_rule = c("score_category"), d30, F.lit(None).cast("int")
    else:
        rule, level, risk_days = c("pricing_rule"), c("risk_level"), c("days_of_stock")
        risk_rule = c("risk_rule").cast("int")
    action, change, suggested = D.pricing_columns(rule, c("current_price"))
    return df.select(
        "product",
        "category",
        F.struct(
            c("last_date").alias("last_date"), c("current_price").alias("current_price"),
            c("current_inventory").alias("current_inventory"), c("last_day_sales").alias("last_day_sales"),
            round_even(c("avg7"), 1).alias("last_7d_avg"),
        ).alias("metrics"),
        F.struct(
            days.alias("daily_units"), c("demand_trend_pct").alias("demand_trend_pct"),
            round_even(conf, 2).alias("confidence_score"), FT.confidence_tier(conf).alias("confidence_tier"),
        ).alias("forecast"),
        F.struct(
            level.alias("risk_level"), risk_days.alias("days_of_stock"), risk_rule.alias("risk_rule"),
            c("priority").cast("int").alias("priority"), c("risk_score").cast("int").alias("risk_score"),
            c("opportunity_score").cast("int").alias("opportunity_score"), c("expiry_date").alias("expiry_date"),
            c("days_to_expiry").cast("int").alias("days_to_expiry"), c("expiry_risk").alias("expiry_risk"),
            c("avg_daily_sales").alias("avg_daily_sales"), c("stockout_status").alias("stockout_status"),
        ).alias("risk"),
        F.struct(
            action.alias("action"), change.alias("change_pct"), suggested.alias("suggested_price"),
            rule.cast("int").alias("rule"), round_even(c("price_volatility"), 3).alias("price_volatility"),
        ).alias("pricing"),
        F.struct(
            c("best_day").alias("best_day"), c("worst_day").alias("worst_day"),
            c("weekend_lift_pct").alias("weekend_lift_pct"), c("pattern").alias("pattern"),
        ).alias("seasonality"),
        F.struct(
            F.coalesce(c("competitor_count"), F.lit(0).cast("long")).alias("competitor_count"),
            round_even(c("market"), 2).alias("avg_market_price"), round_even(c("price_gap"), 1).alias("price_gap_pct"),
            M.position_label(c("market"), c("price_gap")).alias("market_position"),
        ).alias("competition"),
        F.coalesce(c("related"), F.array().cast("array<struct<rank:int,related_product:string,shared_baskets:bigint>>")).alias("related_products"),
        F.when(F.size(F.coalesce(c("related"), F.array())) > 0, F.lit("HIGH")).otherwise(F.lit("LOW")).alias("cross_sell"),
        F.struct(
            *D.action_columns(level, action, suggested), FT.confidence_tier(conf).alias("confidence_tier"),
        ).alias("action"),
    )
