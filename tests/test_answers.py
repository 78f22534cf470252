"""Replies to questions made up for the test, with their figures worked out by hand."""

from __future__ import annotations

from stockpulse.operators.answers import answer_questions


def test_replies_quote_the_figures_of_the_topic(spark):
    listing = spark.sql("""select 'Rice' product, 50D current_price, 47.5D suggested_price, 'DECREASE' pricing_action, 'HIGH_RISK' risk_level,
        12.3D days_of_stock, 123L current_inventory, 'LOW' expiry_risk, 'MEDIUM' confidence_tier
        union all select 'Free', 0D, 0D, 'MAINTAIN', 'SAFE', 1D, 5L, 'NONE', 'HIGH'""")
    forecasts = spark.sql("select 'Rice' product, 77L total_units, 'increasing' direction union all select 'Free', 7L, 'decreasing'")
    baseline = spark.sql("select 'Rice' product, 50D p, 10D q union all select 'Free', 0D, 1D")
    texts = {
        1: ("Rice", "Forecast for rice?"), 2: ("Rice", "pricing of rice"), 3: ("Rice", "rice in STOCK?"), 4: ("Rice", "is rice a risk"),
        5: ("Rice", "what if I reduce the price of rice by 10%"), 6: ("Rice", "what if rice is gone"), 7: ("Rice", "hello rice"),
        8: (None, "forecast please"), 9: ("Free", "what if the price goes up 5%"), 10: ("Rice", "if i reduce the price by 100"),
        11: ("Rice", "compare the price, will demand sell"),
    }
    asked = [(i, text) for i, (_, text) in texts.items()]
    questions = spark.createDataFrame(asked + asked[:3], "question_id long, text string")
    links = spark.createDataFrame([(i, name) for i, (name, _) in texts.items()], "question_id long, product_name string")
    got = {r["question_id"]: r for r in answer_questions(questions, links, listing, forecasts, baseline).collect()}
    assert len(got) == len(texts)
    quoted = {
        1: ("forecast", ["77", "increasing", "MEDIUM"]), 2: ("pricing", ["DECREASE", "50.00", "47.50"]),
        3: ("inventory", ["HIGH_RISK", "12.3", "123"]), 4: ("risk", ["HIGH_RISK", "12.3", "LOW"]),
        # a price 10% lower brings 12% more demand and 0.8% more revenue
        5: ("simulation", ["-10.0%", "45.00", "12.0%", "0.8%", "INCREASE"]), 11: ("forecast", ["77"]),
    }
    for i, row in got.items():
        topic, figures = quoted.get(i, (None, []))
        assert row["answered"] == (i in quoted) and row["reply"], i
        if topic:
            assert row["topic"] == topic and all(f in row["reply"] for f in ["Rice", *figures]), row["reply"]
    assert [got[i]["topic"] for i in (6, 7, 8, 9, 10)] == ["simulation", "general", "forecast", "simulation", "simulation"]
