"""Hand-computed cases for forecast, risk, pricing, seasonality and expiry."""

from __future__ import annotations

import datetime as dt

import pytest

from stockpulse.operators import decisions as D
from stockpulse.operators import features as FT
from helpers import history, union_all

AS_OF = dt.date(2024, 2, 1)

# name: (sales, stock, trend, avg7 rounded, confidence, forecast, days, risk rule, pricing rule, suggested price)
CASES = {
    "flat": ([10] * 14, 100, 0.0, 10.0, 1.0, [10] * 7, 10.0, 6, 5, 100.0),
    "up": (list(range(2, 29, 2)), 110, 13.3, 22.0, 0.5, [22, 22, 23, 23, 24, 24, 24], 5.0, 5, 3, 103.0),
    "down": (list(range(28, 1, -2)), 200, -13.3, 8.0, 0.5, [7, 7, 7, 7, 7, 7, 6], 25.0, 2, 1, 90.0),
    "down_watch": (list(range(28, 1, -2)), 128, -13.3, 8.0, 0.5, [7, 7, 7, 7, 7, 7, 6], 16.0, 3, 4, 93.0),
    "surge": ([2] * 10 + [30] * 4, 36, 24.6, 18.0, 0.5, [18, 19, 19, 20, 21, 21, 22], 2.0, 4, 2, 105.0),
    "weekend": (([10] * 5 + [20] * 2) * 2, 129, 3.4, 12.9, 0.64, [12, 12, 13, 13, 13, 13, 13], 10.0, 6, 5, 100.0),
    "short": ([4, 6, 8], 30, 0.0, 6.0, 0.67, [6] * 7, 5.0, 6, 7, 100.0),
    "zero": ([0] * 14, 50, 0.0, 0.0, 1.0, [1] * 7, 999.0, 6, 7, 100.0),
}


@pytest.fixture(scope="module")
def decided(spark):
    frames = [history(spark, name, sales, stock) for name, (sales, stock, *_) in CASES.items()]
    feats = FT.product_features(union_all(frames))
    return {r["product"]: r for r in D.with_decisions(feats, AS_OF).collect()}, feats


@pytest.mark.parametrize("name", list(CASES))
def test_forecast_risk_price(spark, decided, name):
    rows, feats = decided
    _, _, trend, avg7, conf, forecast, days, risk_rule, pricing_rule, price = CASES[name]
    r = rows[name]
    assert r["demand_trend_pct"] == trend
    assert r["avg_daily_sales"] == avg7
    assert r["days_of_stock"] == days
    assert r["risk_rule"] == risk_rule
    assert r["pricing_rule"] == pricing_rule
    assert r["suggested_price"] == price
    fc = FT.forecast_confidence(feats).where(f"product = '{name}'").first()
    assert fc["confidence_score"] == conf
    units = [x["units"] for x in FT.forecast_demand(feats).where(f"product = '{name}'").orderBy("day_index").collect()]
    assert units == forecast


SEASONS = {
    "flat": ("Consistent Daily", "Friday", "Friday", 0.0),
    "weekend": ("Weekend Peak", "Saturday", "Friday", 100.0),
    "down": ("Weekday Peak", "Monday", "Sunday", -41.2),
    "short": ("Consistent Daily", "Wednesday", "Monday", None),
}


@pytest.mark.parametrize("name", list(SEASONS))
def test_seasonality(decided, name):
    _, feats = decided
    r = FT.weekly_seasonality(feats).where(f"product = '{name}'").first()
    assert (r["pattern"], r["best_day"], r["worst_day"], r["weekend_lift_pct"]) == SEASONS[name]


def test_expiry_tiers(spark):
    offsets = [-1, 1, 2, 3, 4, 7, 8, None]
    expected = ["CRITICAL", "CRITICAL", "HIGH", "HIGH", "MEDIUM", "MEDIUM", "NONE", "NONE"]
    frames = []
    for i, off in enumerate(offsets):
        exp = AS_OF + dt.timedelta(days=off) if off is not None else None
        frames.append(history(spark, f"p{i}", [5] * 3, 10, expiry=exp))
    rows = {r["product"]: r for r in D.expiry_risk(D.with_decisions(FT.product_features(union_all(frames)), AS_OF)).collect()}
    assert [rows[f"p{i}"]["expiry_risk"] for i in range(len(offsets))] == expected
    assert rows["p0"]["days_to_expiry"] == -1
    assert rows["p7"]["days_to_expiry"] is None


def test_critical_expiry_forces_high_risk_and_emergency_sale(spark):
    h = history(spark, "milk", list(range(2, 29, 2)), 110, expiry=AS_OF)
    d = D.with_decisions(FT.product_features(h), AS_OF)
    r = d.first()
    assert r["risk_level"] == "HIGH_RISK" and r["risk_rule"] == 1
    a = D.recommend_action(d).first()
    assert a["stock_action"] == "Emergency Sale Required"
    # pricing does not read expiry, so the emergency sale comes with a 3% rise
    assert a["guidance_price"] == 103


def test_single_row_history(spark):
    """One row with sales: stockout is 1, volatility and price stability are NULL."""
    h = history(spark, "one", [5], 10)
    f = FT.product_features(h).first()
    assert f["stockout"] == 1.0
    assert f["volatility30"] is None
    assert f["price_stability"] is None
    assert f["cv"] == 0.0


def test_period_trend_overlap(spark):
    """With fewer than 2k rows the old block is the oldest k rows."""
    sales = [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]
    f = FT.product_features(history(spark, "p", sales, 10)).first()
    new, old = sum(sales[-7:]) / 7, sum(sales[:7]) / 7
    assert f["trend_7d"] == pytest.approx((new - old) / old * 100)
    assert f["trend_30d"] == 0.0


def test_full_record_agrees_with_flat_queries(spark, data_dir):
    from stockpulse.plans import analytics as A

    root = f"{data_dir}/odd"
    flat = {r["product"]: r for r in A.product_summary(spark, root).collect()}
    scored = {r["product"]: r for r in A.product_summary_scored(spark, root).collect()}
    related = {}
    for r in A.related_products(spark, root).collect():
        related.setdefault(r["product"], []).append((r["rank"], r["related_product"]))
    rules = A.analyze_products(spark, root).collect()
    assert {r["product"] for r in rules} == set(flat)
    for r in rules:
        f = flat[r["product"]]
        assert r["risk"]["risk_level"] == f["risk_level"] and r["risk"]["risk_rule"] == f["risk_rule"]
        assert r["pricing"]["suggested_price"] == f["suggested_price"]
        assert r["competition"]["market_position"] == f["market_position"]
        assert [(x["rank"], x["related_product"]) for x in r["related_products"]] == sorted(related.get(r["product"], []))
        assert r["cross_sell"] == ("HIGH" if related.get(r["product"]) else "LOW")
    for r in A.analyze_products_scored(spark, root).collect():
        s = scored[r["product"]]
        assert (r["risk"]["risk_level"], r["risk"]["days_of_stock"], r["pricing"]["suggested_price"]) == \
            (s["risk_level"], s["days_of_stock"], s["suggested_price"])


def test_stockout_forecast(decided):
    _, feats = decided
    rows = {r["product"]: r for r in FT.stockout_forecast(feats, 30).collect()}
    flat = rows["flat"]  # 10 a day against 100 in stock
    assert (flat["forecast_units"], flat["days_until_stockout"], flat["shortfall_units"]) == (300, 11, 200)
    zero = rows["zero"]  # never sells: forecast 1 a day, 50 in stock
    assert (zero["forecast_units"], zero["days_until_stockout"], zero["shortfall_units"]) == (30, None, 0)


def test_analysis_export_round_trip(spark, data_dir, scratch):
    from stockpulse.plans import analytics as A

    root = f"{data_dir}/odd"
    path = A.export_analysis(spark, root, f"{scratch}/analysis")
    back = spark.read.json(path)
    record = A.analyze_products(spark, root)
    assert back.count() == record.count()
    got = {r["product"]: (r["risk"]["risk_level"], r["pricing"]["suggested_price"], list(r["forecast"]["daily_units"]))
           for r in back.collect()}
    want = {r["product"]: (r["risk"]["risk_level"], r["pricing"]["suggested_price"], list(r["forecast"]["daily_units"]))
            for r in record.collect()}
    assert got == want
