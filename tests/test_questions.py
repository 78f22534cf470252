"""Question tags and product links against a brute-force matcher."""

from __future__ import annotations

import re

import pytest

from stockpulse.operators import history as HI
from stockpulse.operators import questions as QS
from stockpulse.plans import analytics as A

Q_SCHEMA = "question_id long, asked_at timestamp, text string"

# What shoppers say for each intent, in the order in which intents are tried.
PHRASES = {
    "forecast": r"forecast|predict|demand|how many|sales next|will.*sell|expected sales",
    "pricing": r"price|pricing|cost|how much should",
    "inventory": r"stock|inventory|running out",
    "simulation": r"what if|simulate|scenario|if i|happens if|reduce.*by|increase.*by",
    "comparison": r"compare|vs|versus|better|worse|which product|best|worst",
    "risk": r"risk|opportunity|danger|problem|expiring|expire|clearance",
}


def _brute_link(text, catalog):
    t = text.lower()
    for p in catalog:
        if p.lower() in t:
            return p, 1
    for p in catalog:
        if any(len(w) > 3 and w in t for w in p.lower().split()):
            return p, 2
    return None, None


def _brute_tag(text):
    t = text.lower()
    intent = "general"
    for name, phrases in PHRASES.items():
        if re.search(phrases, t):
            intent = name
            break
    pct = None
    if "price" in t:
        m = re.search(r"([0-9]+(?:\.[0-9]+)?)", t)
        if m:
            pct = float(m.group(1))
            if "reduce" in t or "decrease" in t:
                pct = -pct
    return intent, pct


def test_worked_examples(spark):
    catalog = spark.createDataFrame([("Brown Rice (1kg)",), ("Oats",)], "product string")
    # made-up shopper questions for the test
    qs = spark.createDataFrame(
        [(1, None, "What if I reduce oats price by 10%?"), (2, None, "Is rice running out?"), (3, None, "Best price?"),
         (4, None, "hello"), (4, None, "hello"), (5, None, "Will we\nSELL more? obvs"), (6, None, "your pricing?")],
        Q_SCHEMA,
    )
    tags = {r["question_id"]: (r["intent"], r["price_change_pct"]) for r in QS.tag_questions(qs).collect()}
    links = {r["question_id"]: (r["product_name"], r["match_tier"]) for r in QS.link_products(qs, catalog).collect()}
    assert tags == {1: ("pricing", -10.0), 2: ("inventory", None), 3: ("pricing", None), 4: ("general", None),
                    5: ("comparison", None), 6: ("pricing", None)}
    assert links == {1: ("Oats", 1), 2: ("Brown Rice (1kg)", 2), 3: ("Brown Rice (1kg)", 2), 4: (None, None),
                     5: (None, None), 6: (None, None)}


def test_short_names_and_case_twins(spark):
    catalog = spark.createDataFrame([("Tea",), ("TEA",), ("Green Tea Bags",)], "product string")
    # made-up shopper questions for the test
    qs = spark.createDataFrame([(1, None, "any tea left?"), (2, None, "green tea bags price 5"), (3, None, "bags")],
                               Q_SCHEMA)
    links = {r["question_id"]: (r["product_name"], r["match_tier"]) for r in QS.link_products(qs, catalog).collect()}
    names = sorted(["Tea", "TEA", "Green Tea Bags"])
    assert links == {i: _brute_link(t, names) for i, _, t in qs.collect()}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_against_brute_force_on_store_questions(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    qs = spark.read.parquet(f"{root}/shopper_questions.parquet")
    catalog = HI.product_catalog(A.history(spark, root))
    names = sorted(r["product"] for r in catalog.collect())
    texts = {r["question_id"]: r["text"] for r in qs.collect()}
    links = {r["question_id"]: (r["product_name"], r["match_tier"]) for r in QS.link_products(qs, catalog).collect()}
    tags = {r["question_id"]: (r["intent"], r["price_change_pct"]) for r in QS.tag_questions(qs).collect()}
    assert set(links) == set(texts) == set(tags)
    for qid, text in texts.items():
        assert links[qid] == _brute_link(text, names), text
        assert tags[qid] == _brute_tag(text), text
