"""Rule-based decisions over the product features.

Every rule list is first-match, written as one ``when`` chain so it stays a
single projection inside whole-stage code generation.  Rules read rounded
values where the business rule is stated on rounded figures.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.numeric import round_even
from stockpulse.operators.features import confidence, confidence_tier

AS_OF = dt.date(2025, 7, 1)


@dataclass(frozen=True)
class RiskThresholds:
    """Stock-cover and trend thresholds of the inventory risk rules."""

    slow_days: float = 21.0
    slow_trend: float = -5.0
    watch_days: float = 14.0
    fast_days: float = 3.0
    fast_trend: float = 10.0
    quick_days: float = 7.0
    quick_trend: float = 5.0


def expiry_tier(days_to_expiry: Column) -> Column:
    """CRITICAL <= 1 day (expired included), HIGH <= 3, MEDIUM <= 7, else NONE."""
    return (
        F.when(days_to_expiry <= 1, F.lit("CRITICAL"))
        .when(days_to_expiry <= 3, F.lit("HIGH"))
        .when(days_to_expiry <= 7, F.lit("MEDIUM"))
        .otherwise(F.lit("NONE"))
    )


def with_decisions(features: DataFrame, as_of: dt.date | Column = AS_OF, rules: RiskThresholds = RiskThresholds()) -> DataFrame:
    """Add expiry tier, inventory risk, pricing and action columns to the features.

    ``as_of`` is the date from which days to expiry count; it may be a column.
    """
    c = F.col
    days_to_expiry = F.datediff(c("expiry_date"), F.lit(as_of))
    a = round_even(c("avg7"), 1)
    days = F.when(a > 0, c("current_inventory") / a).otherwise(F.lit(999.0))
    t = round_even(c("trend"), 1)
    df = features.select(
        "*",
        days_to_expiry.alias("days_to_expiry"),
        expiry_tier(days_to_expiry).alias("expiry_risk"),
        a.alias("avg_daily_sales"),
        days.alias("days_raw"),
        round_even(days, 1).alias("days_of_stock"),
        t.alias("demand_trend_pct"),
    )
    days, t = c("days_raw"), c("demand_trend_pct")
    rule = (
        F.when(c("expiry_risk") == "CRITICAL", F.lit(1))
        .when((days > rules.slow_days) & (t < rules.slow_trend), F.lit(2))
        .when((days > rules.watch_days) & (t < 0), F.lit(3))
        .when((days < rules.fast_days) & (t > rules.fast_trend), F.lit(4))
        .when((days < rules.quick_days) & (t > rules.quick_trend), F.lit(5))
        .otherwise(F.lit(6))
    )
    level = (
        F.when(rule <= 2, F.lit("HIGH_RISK"))
        .when(rule == 3, F.lit("MEDIUM_RISK"))
        .when(rule <= 5, F.lit("OPPORTUNITY"))
        .otherwise(F.lit("STABLE"))
    )
    df = df.select("*", rule.alias("risk_rule"), level.alias("risk_level"))
    return with_pricing(df)


def pricing_rule(level: Column, d: Column, t: Column, v: Column) -> Column:
    """Seven ordered price rules on risk level, rounded days and trend, volatility."""
    return (
        F.when((level == "HIGH_RISK") & (d > 21), F.lit(1))
        .when((level == "OPPORTUNITY") & (t > 15), F.lit(2))
        .when((t > 10) & (d < 10), F.lit(3))
        .when((t < -10) & (d > 14), F.lit(4))
        .when((F.abs(t) < 5) & (d > 7) & (d < 14), F.lit(5))
        .when(v > 0.15, F.lit(6))
        .otherwise(F.lit(7))
    )


def pricing_columns(rule: Column, price: Column) -> tuple[Column, Column, Column]:
    action = F.when(rule.isin(1, 4), F.lit("DECREASE")).when(rule.isin(2, 3), F.lit("INCREASE")).otherwise(F.lit("HOLD"))
    change = (
        F.when(rule == 1, F.lit(-10.0))
        .when(rule == 2, F.lit(5.0))
        .when(rule == 3, F.lit(3.0))
        .when(rule == 4, F.lit(-7.0))
        .otherwise(F.lit(0.0))
    )
    suggested = round_even(price * (F.lit(1.0) + change / F.lit(100.0)), 2)
    return action, change, suggested


def with_pricing(df: DataFrame) -> DataFrame:
    c = F.col
    rule = pricing_rule(c("risk_level"), c("days_of_stock"), c("demand_trend_pct"), c("price_volatility"))
    df = df.select("*", rule.alias("pricing_rule"))
    action, change, suggested = pricing_columns(c("pricing_rule"), c("current_price"))
    return df.select(
        "*",
        action.alias("pricing_action"),
        change.alias("change_pct"),
        suggested.alias("suggested_price"),
    )


def expiry_risk(decided: DataFrame) -> DataFrame:
    return decided.select("product", "expiry_date", F.col("days_to_expiry").cast("int"), "expiry_risk")


def inventory_risk(decided: DataFrame) -> DataFrame:
    return decided.select(
        "product", "current_inventory", "avg_daily_sales", "days_of_stock", "expiry_risk", "risk_level",
        F.col("risk_rule").cast("int"),
    )


def recommend_pricing(decided: DataFrame) -> DataFrame:
    return decided.select(
        "product", "current_price", "pricing_action", "change_pct", F.col("pricing_rule").cast("int"), "suggested_price"
    )


def action_columns(level: Column, pricing_action: Column, suggested: Column) -> tuple[Column, Column, Column]:
    """``stock_action``, ``guidance_price`` and ``trend_word`` for a risk level and a price advice."""
    c = F.col
    stock_action = (
        F.when(c("expiry_risk") == "CRITICAL", F.lit("Emergency Sale Required"))
        .when(c("expiry_risk") == "HIGH", F.lit("Clearance Sale"))
        .when(level == "HIGH_RISK", F.lit("Reduce Stock"))
        .when(level == "OPPORTUNITY", F.lit("Buy More Stock"))
        .otherwise(F.lit("Keep as is"))
    )
    guidance = F.when(pricing_action.isin("INCREASE", "DECREASE"), suggested).otherwise(c("current_price"))
    trend_word = F.when(c("demand_trend_pct") > 0, F.lit("rising")).otherwise(F.lit("falling"))
    return stock_action.alias("stock_action"), guidance.cast("long").alias("guidance_price"), trend_word.alias("trend_word")


def recommend_action(decided: DataFrame) -> DataFrame:
    return decided.select(
        "product",
        *action_columns(F.col("risk_level"), F.col("pricing_action"), F.col("suggested_price")),
        confidence_tier(confidence(decided)).alias("confidence_tier"),
    )


def with_scores(decided: DataFrame) -> DataFrame:
    """Additive risk and opportunity scores (the scored risk model).

    The expiry tier here counts days from the product's latest history date.
    """
    c = F.col
    tier = expiry_tier(F.datediff(c("expiry_date"), c("last_date")))
    tr, days, vol, so, t = c("trend_7d"), c("days30"), c("volatility30"), c("stockout"), c("demand_trend_pct")

    def pts(cond: Column, p: int) -> Column:
        return F.when(cond, F.lit(p)).otherwise(F.lit(0))

    risk = (
        F.when(tier == "CRITICAL", F.lit(100)).when(tier == "HIGH", F.lit(50)).when(tier == "MEDIUM", F.lit(20)).otherwise(F.lit(0))
        + pts(tr < -10, 30) + pts(days > 25, 25) + pts(so > 0.3, 20) + pts(vol > 0.4, 15)
    )
    opp = pts(tr > 15, 30) + pts(days < 7, 25) + pts(t > 10, 20) + pts((vol < 0.2) & (tr > 5), 15)
    df = decided.select("*", risk.alias("risk_score"), opp.alias("opportunity_score"))
    risk, opp = c("risk_score"), c("opportunity_score")
    choice = (
        F.when((risk >= 60) & (opp < 30), F.struct(F.lit("HIGH_RISK").alias("c"), F.lit(1).alias("p")))
        .when((opp >= 60) & (risk < 30), F.struct(F.lit("OPPORTUNITY").alias("c"), F.lit(1).alias("p")))
        .when(risk > opp, F.struct(F.lit("MEDIUM_RISK").alias("c"), F.lit(2).alias("p")))
        .when(opp > risk, F.struct(F.lit("STABLE").alias("c"), F.lit(2).alias("p")))
        .otherwise(F.struct(F.lit("STABLE").alias("c"), F.lit(3).alias("p")))
    )
    direction = F.when(tr > 5, F.lit("up")).when(tr < -5, F.lit("down")).otherwise(F.lit("flat"))
    status = F.when(days <= 3, F.lit("IMMINENT")).when(days <= 7, F.lit("SOON")).otherwise(F.lit("SAFE"))
    return df.select(
        "*",
        choice["c"].alias("score_category"),
        choice["p"].alias("priority"),
        direction.alias("direction"),
        status.alias("stockout_status"),
    )


def score_risk(scored: DataFrame) -> DataFrame:
    return scored.select(
        "product",
        F.col("risk_score").cast("int"),
        F.col("opportunity_score").cast("int"),
        F.col("score_category").alias("category"),
        F.col("priority").cast("int"),
        "direction",
        "stockout_status",
    )


def product_summary_scored(scored: DataFrame) -> DataFrame:
    """Pricing rules re-run with the scored risk level and 30-row days of stock."""
    c = F.col
    d = round_even(c("days30"), 1)
    rule = pricing_rule(c("score_category"), d, c("demand_trend_pct"), c("price_volatility"))
    action, _, suggested = pricing_columns(rule, c("current_price"))
    return scored.select(
        "product",
        c("score_category").alias("risk_level"),
        c("priority").cast("int"),
        d.alias("days_of_stock"),
        action.alias("pricing_action"),
        rule.cast("int").alias("pricing_rule"),
        suggested.alias("suggested_price"),
    )
