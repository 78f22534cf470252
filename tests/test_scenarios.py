"""Scenario formulas on the worked baseline: price 150, demand 30 a day, stock 300."""

from __future__ import annotations

import pytest

from stockpulse.operators import scenarios as SC

BASE = "product string, p double, stock long, q double, f double"
SCEN = ("scenario_id string, kind string, product_name string, segment string, new_price double, "
        "price_change_pct double, discount_pct double, duration_days int, target_days double, target_units long, "
        "competitor_drop_pct double, ad_spend double, lift_pct double")


def _s(sid, kind, product=None, segment=None, **kw):
    """A scenario row made up for the test."""
    cols = ["new_price", "price_change_pct", "discount_pct", "duration_days", "target_days", "target_units",
            "competitor_drop_pct", "ad_spend", "lift_pct"]
    return (sid, kind, product, segment, *[kw.get(c) for c in cols])


@pytest.fixture(scope="module")
def base(spark):
    return spark.createDataFrame([("A", 150.0, 300, 30.0, 30.0), ("Z", 0.0, 0, 0.0, 1.0)], BASE)


def _grid(spark, base, rows, kinds):
    return SC.product_grid(base, spark.createDataFrame(rows, SCEN), kinds)


def test_price(spark, base):
    r = SC.price_impact(_grid(spark, base, [_s("s1", "price", "A", new_price=180.0)], ["price"])).first()
    assert (r["price_change_pct"], r["demand_change_pct"], r["new_daily_demand"], r["revenue_change_pct"], r["verdict"]) == \
        (20.0, -24.0, 22, -8.8, "DECREASE")


def test_price_all_products_skips_zero_price(spark, base):
    rows = SC.price_impact(_grid(spark, base, [_s("s1", "price", None, new_price=180.0)], ["price"])).collect()
    assert [r["product"] for r in rows] == ["A"]


def test_promotion(spark, base):
    r = SC.promotion_impact(_grid(spark, base, [_s("s", "promotion", "A", discount_pct=10.0, duration_days=7)],
                                  ["promotion"])).first()
    assert (r["lift_pct"], r["new_daily_sales"], r["revenue_impact"], r["verdict"], r["is_profitable"]) == \
        (20.0, 36, 2520.0, "RUN", True)


def test_stock_target(spark, base):
    rows = [_s("d14", "stock_days", "A", target_days=14.0), _s("d5", "stock_days", "A", target_days=5.0),
            _s("u0", "stock_units", "Z", target_units=10)]
    got = {r["scenario_id"]: tuple(r)[2:] for r in SC.stock_target_impact(_grid(spark, base, rows, ["stock_days", "stock_units"])).collect()}
    assert got["d14"] == (40.0, 32.0, 18.0, 0.0, "INCREASE")
    assert got["d5"] == (-50.0, 0.0, -22.5, 10.0, "HOLD")
    # from zero stock the change is undefined and the reduction is the 40 limit
    assert got["u0"][0] is None and got["u0"][1] == 40.0 and got["u0"][4] == "INCREASE"


def test_competitor_and_campaign(spark, base):
    rows = [_s("c10", "competitor", "A", competitor_drop_pct=10.0), _s("c20", "competitor", "A", competitor_drop_pct=20.0)]
    got = {r["scenario_id"]: (r["demand_impact_pct"], r["verdict"]) for r in SC.competitor_impact(_grid(spark, base, rows, ["competitor"])).collect()}
    assert got == {"c10": (-7.0, "MONITOR"), "c20": (-14.0, "MATCH_PRICE")}
    r = SC.campaign_impact(_grid(spark, base, [_s("m", "campaign", "A", ad_spend=200.0, lift_pct=15.0)], ["campaign"])).first()
    assert (r["daily_revenue_gain"], r["break_even_days"], r["verdict"]) == (675.0, 0.3, "RUN_CAMPAIGN")


def test_rejects_name_first_failing_parameter(spark):
    rows = [_s("a", "price", "A", new_price=-1.0), _s("b", "promotion", "A", discount_pct=70.0, duration_days=0),
            _s("c", "promotion", "A", discount_pct=10.0, duration_days=0), _s("d", "stock_days", "A", target_days=0.0),
            _s("e", "store_campaign", None, "ALL", ad_spend=None, lift_pct=None), _s("f", "store_price", None, "NOPE", price_change_pct=5.0),
            _s("g", "teleport"), _s("h", "price", "A", new_price=10.0)]
    got = {r["scenario_id"]: r["reason"] for r in SC.scenario_rejects(spark.createDataFrame(rows, SCEN)).collect()}
    assert got == {"a": "new_price", "b": "discount_pct", "c": "duration_days", "d": "target_days", "e": "ad_spend",
                   "f": "segment", "g": "kind"}


def test_portfolio_segments_and_empty_segment(spark):
    risk = spark.createDataFrame([("A", "STABLE", 100.0, 10.0), ("B", "HIGH_RISK", 50.0, 4.0)],
                                 "product string, risk_level string, p double, q double")
    scen = spark.createDataFrame([_s("all", "store_price", None, "ALL", price_change_pct=10.0),
                                  _s("none", "store_price", None, "OPPORTUNITY", price_change_pct=10.0)], SCEN)
    got = {r["scenario_id"]: r for r in SC.portfolio_price_impact(risk, scen).collect()}
    base = 30 * (10 * 100 + 4 * 50)
    change = 30 * ((10 * 0.88 * 110 - 1000) + (4 * 0.88 * 55 - 200))
    assert got["all"]["products_impacted"] == 2
    assert got["all"]["base_revenue"] == base
    assert got["all"]["revenue_change"] == pytest.approx(change, abs=0.01)
    assert got["none"]["products_impacted"] == 0 and got["none"]["verdict"] == "NEGATIVE"
    assert got["none"]["base_revenue"] == 0.0
    camp = spark.createDataFrame([_s("m", "store_campaign", None, "STABLE", ad_spend=100.0, lift_pct=10.0)], SCEN)
    r = SC.portfolio_campaign_impact(risk, camp).first()
    assert r["revenue_change"] == 30 * 100.0 and r["net_gain"] == 2900.0 and r["return_on_spend_pct"] == 3000.0


def test_portfolio_equals_a_sum_over_products(spark):
    products = [(f"P{i}", ["HIGH_RISK", "STABLE", "OPPORTUNITY"][i % 3], 10.0 + i * 1.37, (i % 7) * 0.9 - (i == 4)) for i in range(40)]
    risk = spark.createDataFrame(products, "product string, risk_level string, p double, q double")
    rows = [_s(f"{seg}{x}", "store_price", None, seg, price_change_pct=x) for seg in ("ALL", "STABLE", "MEDIUM_RISK") for x in (-20.0, 10.0, 90.0)]
    rows += [_s(f"{seg}{x}{copy}", "store_promotion", None, seg, discount_pct=x, duration_days=7) for seg in ("ALL", "HIGH_RISK") for x in (10.0, 45.0) for copy in "ab"]
    rows += [_s(f"{seg}c{copy}", "store_campaign", None, seg, ad_spend=50.0 * copy, lift_pct=7.0) for seg in ("ALL", "STABLE") for copy in (1, 2)]
    found = {r["scenario_id"]: r for r in SC.store_scenario_report(risk, spark.createDataFrame(rows, SCEN)).collect()}
    assert len(found) == len(rows)
    for row in rows:
        name, kind, segment = row[0], row[1], row[3]
        some = [(p, q) for _, level, p, q in products if segment in ("ALL", level)]
        if kind == "store_price":
            x = row[5]
            change = sum(30 * (max(0, q * (1 - 1.2 * x / 100)) * p * (1 + x / 100) - q * p) for p, q in some)
            base = sum(30 * q * p for p, q in some)
        elif kind == "store_promotion":
            x, d = row[6], row[7]
            change = sum(round(q * (1 + 2 * x / 100) * d * p * (1 - x / 100) - q * d * p, 2) for p, q in some)
            base = sum(q * p * d for p, q in some)
        else:
            change = 30 * sum(round(q * 0.07 * p, 2) for p, q in some)
            base = sum(30 * q * p for p, q in some)
        assert found[name]["products_impacted"] == len(some)
        assert (found[name]["base_revenue"], found[name]["revenue_change"]) == (pytest.approx(base, abs=0.02), pytest.approx(change, abs=0.35))


def test_scenarios_meet_sums_by_hash(spark):
    risk = spark.createDataFrame([(str(i), "STABLE", 2.0, float(i)) for i in range(50)], "product string, risk_level string, p double, q double")
    rows = [_s(str(i), "store_promotion", None, "ALL", discount_pct=10.0, duration_days=7) for i in range(50)]
    report = SC.portfolio_promotion_impact(risk, spark.createDataFrame(rows, SCEN))
    assert len({r["revenue_change"] for r in report.collect()}) == 1
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
