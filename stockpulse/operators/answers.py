"""Replies to shoppers' questions, with the present figures of the product each question is about."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.numeric import round_even
from stockpulse.operators.questions import mentions, tag_questions
from stockpulse.operators.scenarios import price_effects

FORECAST = "%s: %d units are expected to sell in the next seven days, and demand is %s. Confidence in this forecast: %s."
PRICING = "%s: price advice %s. It costs %s now; the suggested price is %s."
INVENTORY = "%s: %d units are in stock, enough for %s days of sales. Risk level: %s."
RISK = "%s: risk level %s. Stock covers %s days of sales. Expiry risk: %s."
SIMULATION = "%s: a price change of %s%% to %s would change demand by %s%% and revenue by %s%%. Verdict: %s."
NO_PRODUCT = "Which product do you mean? Please give its name."
NO_PRICE = "%s: please say by how many percent its price should change, so that a price above 0 remains."
OTHER_TOPIC = "%s: please ask about its forecast, price, stock or risk, or about the effect of a price change."


def _number(value: str | Column, digits: int) -> Column:
    return F.format_string(f"%.{digits}f", round_even(F.col(value) if isinstance(value, str) else value, digits))


def answer_questions(questions: DataFrame, links: DataFrame, listing: DataFrame, forecasts: DataFrame, baseline: DataFrame) -> DataFrame:
    """One reply per question.

    ``links`` names each question's product, ``listing`` holds the decisions per product, ``forecasts`` the totals of the
    coming week and ``baseline`` price ``p`` and daily sales ``q``.  A question about a price change counts as a simulation
    even where its words also fit another topic.  Questions that cannot be answered get a reply that says what to ask.
    """
    c = F.col
    hypothetical = questions.dropDuplicates(["question_id"]).select(
        "question_id", mentions(F.lower("text"), "simulation").alias("hypothetical"))
    asked = tag_questions(questions).join(hypothetical, "question_id").join(links.select("question_id", "product_name"), "question_id")
    figures = listing.select(
        F.col("product").alias("product_name"), "current_price", "suggested_price", "pricing_action", "risk_level", "days_of_stock",
        "current_inventory", "expiry_risk", "confidence_tier",
    ).join(forecasts.select(F.col("product").alias("product_name"), "total_units", "direction"), "product_name").join(
        baseline.select(F.col("product").alias("product_name"), "p", "q"), "product_name")
    topic = F.when(c("price_change_pct").isNotNull() & c("hypothetical"), "simulation").otherwise(c("intent"))
    rows = asked.join(figures, "product_name", "left").withColumns({"topic": topic, "new_price": c("p") * (1 + c("price_change_pct") / 100)})
    _, demand, revenue, verdict = price_effects(c("p"), c("q"), c("new_price"))
    name, days = c("product_name"), _number("days_of_stock", 1)
    replies = {
        "forecast": F.format_string(FORECAST, name, c("total_units"), c("direction"), c("confidence_tier")),
        "pricing": F.format_string(PRICING, name, c("pricing_action"), _number("current_price", 2), _number("suggested_price", 2)),
        "inventory": F.format_string(INVENTORY, name, c("current_inventory"), days, c("risk_level")),
        "risk": F.format_string(RISK, name, c("risk_level"), days, c("expiry_risk")),
        "simulation": F.when((c("p") > 0) & (c("new_price") > 0), F.format_string(
            SIMULATION, name, _number("price_change_pct", 1), _number("new_price", 2), _number(demand, 1), _number(revenue, 1), verdict)),
    }
    found = F.lit(None).cast("string")
    for about, reply in replies.items():
        found = F.when(c("topic") == about, reply).otherwise(found)
    help_text = F.when(name.isNull(), NO_PRODUCT).when(c("topic") == "simulation", F.format_string(NO_PRICE, name)).otherwise(
        F.format_string(OTHER_TOPIC, name))
    answered = rows.withColumn("answer", F.when(name.isNotNull(), found))
    return answered.select("question_id", "topic", "product_name", c("answer").isNotNull().alias("answered"),
                           F.coalesce("answer", help_text).alias("reply"))
