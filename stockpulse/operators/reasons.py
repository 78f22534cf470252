"""Sentences that explain each product's risk level, price advice and recommended action."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.operators.decisions import action_columns

#: What led to each risk rule but the first; the stock cover goes into the gap.
RISK_TEXTS = {
    2: "Stock covers %.1f days of sales while demand is falling fast, so much of it may be left over.",
    3: "Stock covers %.1f days of sales while demand is falling.",
    4: "Stock covers only %.1f days of sales while demand is rising fast.",
    5: "Stock covers only %.1f days of sales while demand is rising.",
    6: "Stock covers %.1f days of sales; with the present demand trend, no rule for surplus or shortage applies.",
}
#: What led to each price rule.
PRICING_TEXTS = {
    1: "The product is at high risk and has over three weeks of stock, so a lower price should clear it.",
    2: "Demand is rising sharply and stock is short, so the price can go up.",
    3: "Demand is rising and stock is below ten days of sales, so a small price rise is safe.",
    4: "Demand is falling and stock exceeds two weeks of sales, so a lower price should support sales.",
    5: "Demand is steady and stock covers between one and two weeks, so the price stays.",
    6: "The price has varied widely of late, so it stays until it settles.",
    7: "No rule for a price change applies, so the price stays.",
}


def _choose(rule: Column, texts: dict[int, Column]) -> Column:
    chosen = F.lit("")
    for number, text in texts.items():
        chosen = F.when(rule == number, text).otherwise(chosen)
    return chosen


def expiry_sentence(days: Column) -> Column:
    """When the product's earliest batch expires or has expired."""
    size = F.concat(F.abs(days).cast("string"), F.when(F.abs(days) == 1, F.lit(" day")).otherwise(F.lit(" days")))
    return F.when(days < 0, F.concat(F.lit("The earliest batch expired "), size, F.lit(" ago."))).otherwise(
        F.concat(F.lit("The earliest batch expires in "), size, F.lit(".")))


def decision_reasons(decided: DataFrame) -> DataFrame:
    """One row per product: its levels, rules and actions, and a text for each that quotes the figures."""
    c = F.col
    stock_action, guidance, trend_word = action_columns(c("risk_level"), c("pricing_action"), c("suggested_price"))
    rows = decided.select("*", stock_action, guidance, trend_word)
    expiry = expiry_sentence(c("days_to_expiry"))
    risk = _choose(c("risk_rule"), {1: expiry} | {n: F.format_string(text, c("days_of_stock")) for n, text in RISK_TEXTS.items()})
    warning = F.when(c("expiry_risk").isin("HIGH", "MEDIUM"), F.concat(F.lit(" "), expiry)).otherwise(F.lit(""))
    price = c("guidance_price").cast("string")
    change = F.format_string("%.1f%%", F.abs(c("change_pct")))
    advice = (
        F.when(c("pricing_action") == "INCREASE", F.concat(F.lit("Raise the price by "), change, F.lit(" to about "), price))
        .when(c("pricing_action") == "DECREASE", F.concat(F.lit("Lower the price by "), change, F.lit(" to about "), price))
        .otherwise(F.concat(F.lit("Hold the price at about "), price))
    )
    trend = F.concat(F.lit(". Demand trend: "), c("trend_word"), F.format_string(", %.1f%%.", F.abs(c("demand_trend_pct"))))
    return rows.select(
        "product", "risk_level", c("risk_rule").cast("int"), "pricing_action", c("pricing_rule").cast("int"), "stock_action",
        F.concat(risk, warning).alias("risk_reason"),
        _choose(c("pricing_rule"), {n: F.lit(text) for n, text in PRICING_TEXTS.items()}).alias("pricing_reason"),
        F.concat(c("stock_action"), F.lit(". "), advice, trend).alias("action_summary"),
    )
