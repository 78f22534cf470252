"""Store reports over a hand-made decision listing."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import history, union_all
from stockpulse.operators import decisions as D
from stockpulse.operators import features as FT
from stockpulse.operators import reports as RP
from stockpulse.plans import analytics as A

LISTING = ("product string, risk_level string, pricing_action string, pattern string, days_of_stock double, demand_trend_pct double, risk_rule int, "
           "current_inventory long, current_price double, avg_daily_sales double, expiry_risk string, days_to_expiry int, category string, suggested_price double")
ROWS = [
    ("a", "HIGH_RISK", "DECREASE", "Weekend Peak", 30.0, -9.0, 2, 10, 2.5, 1.0, "NONE", None, "X", 2.25),
    ("b", "HIGH_RISK", "DECREASE", "Stable", 999.0, 0.0, 1, 4, 1.0, 0.0, "CRITICAL", -3, "X", 0.9),
    ("c", "OPPORTUNITY", "INCREASE", "Weekend Peak", 2.0, 12.0, 4, 6, 5.0, 3.0, "NONE", 20, "Y", 5.25),
    ("d", "STABLE", "HOLD", "Stable", 10.0, 3.0, 6, 0, 7.0, 2.0, "HIGH", 3, None, 7.0),
    ("B", "HIGH_RISK", "HOLD", "Stable", 25.0, -6.0, 2, 1, 1.0, 1.0, "MEDIUM", 6, "X", 1.0),
    ("e", "MEDIUM_RISK", "HOLD", "Stable", 15.0, -1.0, 3, 2, 10.0, 1.0, "HIGH", 2, "Y", 10.0),
]


@pytest.fixture(scope="module")
def listing(spark):
    return spark.createDataFrame(ROWS, LISTING).cache()


def test_insights(listing):
    assert tuple(RP.insights_summary(listing).first()) == (6, 3, 1, ["B", "a", "b"], ["c"])
    assert tuple(RP.insights_summary(listing.limit(0)).first()) == (0, 0, 0, [], [])


def test_store_health(listing):
    assert tuple(RP.store_health(listing).first()) == (6, 3, 1, 2, 1, 2, 2, "warning")
    assert RP.store_health(listing.filter("product in ('a', 'c')")).first()["headline"] == "neutral"
    assert RP.store_health(listing.filter("product = 'c'")).first()["headline"] == "positive"


def test_products_of_one_risk_class(listing):
    assert {tuple(r) for r in RP.products_by_risk(listing, "HIGH_RISK").collect()} == {("a", 30.0, -9.0, 2), ("b", 999.0, 0.0, 1), ("B", 25.0, -6.0, 2)}


def test_dashboard(listing):
    found = RP.dashboard_metrics(listing).first()
    assert tuple(found) == (3, 1, 1, 1, 25.0 + 4 + 30 + 0 + 1 + 20, pytest.approx((30 + 2 + 10 + 25 + 15) / 5), 4, ["c", "d", "b", "e", "B"], ["a", "B", "e", "b", "d"])


def test_roll_up_and_clearance(listing):
    assert {tuple(r) for r in RP.category_risk_rollup(listing).collect()} == {
        ("X", "HIGH_RISK", 3, 15, 30.0), ("Y", "OPPORTUNITY", 1, 6, 30.0), (None, "STABLE", 1, 0, 0.0), ("Y", "MEDIUM_RISK", 1, 2, 20.0)}
    assert {tuple(r) for r in RP.expiry_clearance_list(listing).collect()} == {("b", -3, 4, 4.0, 0.9, "HIGH_RISK"), ("e", 2, 2, 20.0, 10.0, "MEDIUM_RISK")}


def test_listing_columns(spark):
    as_of = dt.date(2024, 2, 1)
    rows = union_all([history(spark, "up", list(range(2, 29, 2)), 110), history(spark, "down", list(range(28, 1, -2)), 200, expiry=as_of + dt.timedelta(days=5)),
                      history(spark, "flat", [10] * 14, 100, expiry=as_of + dt.timedelta(days=8))])
    quotes = spark.createDataFrame([("up", "x", as_of, 50.0), ("down", "x", as_of, 200.0)], "product_name string, competitor string, quote_date date, price double")
    found = A.summary(D.with_decisions(FT.product_features(rows), as_of), quotes).select(*A.SUMMARY_COLUMNS).collect()
    assert {r["product"]: (r["trend_band"], r["alert"], r["market_position"], r["current_price"], r["current_inventory"], r["confidence_tier"]) for r in found} == {
        "up": ("rising", False, "Premium / Overpriced", 100.0, 110, "MEDIUM"), "down": ("falling", True, "Budget / Underpriced", 100.0, 200, "MEDIUM"),
        "flat": ("stable", False, None, 100.0, 100, "HIGH")}
