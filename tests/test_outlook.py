"""Forecast accuracy, weekly listings, expected waste, daily drift, unknown names and reasons."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import pytest

from helpers import history, union_all
from stockpulse.operators import decisions as D
from stockpulse.operators import ledger as LG
from stockpulse.operators import names as NM
from stockpulse.operators import outlook as O

AS_OF = dt.date(2025, 7, 1)


def exact_units(sales: list[int], day: int) -> int:
    """The forecast from a product's sales so far, in fractions."""
    last, fourteen = sales[-7:], sales[-14:]
    n, mean = len(fourteen), Fraction(sum(fourteen), len(fourteen))
    trend = Fraction(0)
    if n >= 7 and mean > 0:
        middle = Fraction(n - 1, 2)
        slope = sum((i - middle) * s for i, s in enumerate(fourteen)) / sum((i - middle) ** 2 for i in range(n))
        trend = slope / max(mean, 1)
    return max(1, int(Fraction(sum(last), len(last)) * (1 + trend * day / 7)))


def test_forecast_backtest(spark):
    rng = random.Random(4)
    series = {"example": [4] + [2] * 7, "short": [3] * 7, "none sold": [0] * 20, "mixed": [rng.randrange(40) for _ in range(60)]}
    rows = {r["product"]: r for r in O.forecast_backtest(union_all([history(spark, n, s, 10) for n, s in series.items()])).collect()}
    assert tuple(rows["example"])[1:] == (7, 4.0, 2.0, 2.0, 2.0)
    assert tuple(rows["short"])[1:] == (0, None, None, None, None)
    assert tuple(rows["none sold"])[1:] == (91, 1.0, 0.0, 1.0, 0.0)
    sales = series["mixed"]
    pairs = [(exact_units(sales[:i + 1], d), sales[i + d]) for i in range(len(sales) - 7) for d in range(1, 8)]
    assert rows["mixed"]["forecasts"] == len(pairs)
    assert rows["mixed"]["mean_forecast"] == pytest.approx(sum(f for f, _ in pairs) / len(pairs))
    assert rows["mixed"]["mean_abs_error"] == pytest.approx(sum(abs(f - a) for f, a in pairs) / len(pairs))


def test_expiry_waste_equals_selling_batch_by_batch(spark):
    rng = random.Random(5)
    stock = {"example": (10.0, [(30, 2), (50, 6)]), "unsold": (0.0, [(5, 9), (4, None)]), "expired": (3.0, [(7, -1), (6, 0), (9, 2)])}
    stock |= {f"p{i}": (float(rng.randrange(1, 9)), [(rng.randrange(1, 40), rng.choice([None, *range(-1, 15)])) for _ in range(6)]) for i in range(20)}
    rows, want = [], {}
    for name, (q, batches) in stock.items():
        placed = [(len(rows) + i, name, size, AS_OF + dt.timedelta(days=days) if days is not None else None) for i, (size, days) in enumerate(batches)]
        rows += placed
        now = 0.0
        for batch, _, size, expiry in sorted(placed, key=lambda b: (b[3] is not None, b[3] or AS_OF, b[0])):
            limit = (expiry - AS_OF).days if expiry else float("inf")
            left = size - q * max(0.0, limit - now) if expiry else 0.0
            want[batch] = round(max(left, 0.0), 2)
            now = max(now, min(now + size / q if q else float("inf"), limit)) if q or expiry else now
    rows += [(900, "not known", 5, None), (901, "example", 0, None)]
    batches = spark.createDataFrame(rows, "batch_id long, product_name string, quantity long, expiry_date date")
    baseline = spark.createDataFrame([(n, 2.0, q) for n, (q, _) in stock.items()], "product string, p double, q double")
    got = {r["batch_id"]: r for r in O.expiry_waste(batches, baseline, AS_OF).collect()}
    assert got[0]["unsold_units"] == got[1]["unsold_units"] == 10.0 and got[0]["loss_value"] == 20.0
    assert got.pop(900)["unsold_units"] is None
    assert {b: r["unsold_units"] for b, r in got.items()} == pytest.approx(want, abs=0.011)


def test_drift_starts_with_the_first_restock(spark):
    sold = [(1, 1, -4), (2, 3, -20), (3, 5, 6), (4, 6, -1)]
    ledger = spark.createDataFrame(
        [(i, dt.datetime(2025, 7, day, 9), "milk", "SALE" if n < 0 else "RESTOCK", n) for i, day, n in sold],
        "txn_id long, ts timestamp, product_name string, transaction_type string, signed_quantity long")
    products = spark.createDataFrame([("milk", 10), ("bread", None)], "product_name string, current_inventory long")
    batches = spark.createDataFrame([("milk", 7), ("milk", 3), ("milk", 0)], "product_name string, quantity long")
    days = LG.stock_reconciliation_by_day(LG.stock_days(ledger, products), products, batches).orderBy("day").collect()
    start = dt.date(2025, 7, 5)
    assert [tuple(r)[2:] for r in days] == [(6, 6, 0, 0, start), (0, 0, 0, 0, start), (6, 0, 6, 6, start), (5, 0, 5, -1, start)]


def test_unknown_names_match_one_product_or_none(spark):
    products = spark.createDataFrame([("Rye Bread",), ("Milk",), ("MILK",)], "product_name string")
    rejected = spark.createDataFrame(
        [(1, "rye  BREAD ", 3, "SALE", "unknown_product"), (2, "rye  BREAD ", 9, "RESTOCK", "unknown_product"),
         (3, "milk", 1, "SALE", "unknown_product"), (4, "Milk", 0, "SALE", "bad_quantity")],
        "txn_id long, product_name string, quantity long, transaction_type string, reason string")
    lines = spark.createDataFrame([("milk",), ("Milk",), ("Tea",)], "product string")
    rows = {tuple(r) for r in NM.unknown_product_matches(rejected, lines, products).collect()}
    assert rows == {("rye  BREAD ", "Rye Bread", 1, 2, 3, 0), ("milk", None, 2, 1, 1, 1), ("Tea", None, 0, 0, 0, 1)}


def test_weekly_listing_ends_with_the_present_one(spark, data_dir):
    from stockpulse.plans import analytics as A

    rows = A.product_summary_history(spark, f"{data_dir}/odd").collect()
    present = {tuple(r) for r in A.product_summary(spark, f"{data_dir}/odd").collect()}
    assert {tuple(r)[1:-1] for r in rows if r["as_of"] == AS_OF} == present
    levels = {(r["product"], r["as_of"]): r["risk_level"] for r in rows}
    assert all(r["previous_risk_level"] == levels.get((r["product"], r["as_of"] - dt.timedelta(days=7))) for r in rows)


def test_reasons_quote_the_figures(spark, data_dir):
    from stockpulse.plans import analytics as A

    root = f"{data_dir}/odd"
    figures = {r["product"]: r for r in A.decided(spark, root).collect()}
    actions = {r["product"]: r for r in A.recommend_action(spark, root).collect()}
    texts = {}
    for r in A.decision_reasons(spark, root).collect():
        f, a = figures[r["product"]], actions[r["product"]]
        expiry = str(abs(f["days_to_expiry"] or 0)) + " day"
        assert (expiry if r["risk_rule"] == 1 else f"{f['days_of_stock']:.1f} days") in r["risk_reason"]
        assert f["expiry_risk"] not in ("HIGH", "MEDIUM") or expiry in r["risk_reason"]
        assert r["action_summary"].startswith(a["stock_action"]) and f"about {a['guidance_price']}." in r["action_summary"]
        assert f"{a['trend_word']}, {abs(f['demand_trend_pct']):.1f}%" in r["action_summary"]
        assert (r["pricing_action"] == "HOLD") != (f"by {abs(f['change_pct']):.1f}%" in r["action_summary"])
        texts.setdefault(r["pricing_rule"], set()).add(r["pricing_reason"])
    assert all(len(t) == 1 for t in texts.values()) and len(set.union(*texts.values())) == len(texts)


# days to expiry, seven-row trend, days of stock, volatility, stock-out score, demand trend:
# risk and opportunity points, category, priority, direction, stock-out status
SCORES = [
    ((1, -10.1, 25.1, 0.41, 0.31, 0.0), (190, 0, "HIGH_RISK", 1, "down", "SAFE")),
    ((None, 15.1, 6.9, 0.19, 0.0, 10.1), (0, 90, "OPPORTUNITY", 1, "up", "SOON")),
    ((8, -10.0, 25.0, 0.4, 0.3, 10.0), (0, 0, "STABLE", 3, "down", "SAFE")),
    ((8, 15.0, 7.0, 0.2, 0.3, 10.0), (0, 0, "STABLE", 3, "up", "SOON")),
    ((3, 0.0, 3.0, 0.3, 0.0, 0.0), (50, 25, "MEDIUM_RISK", 2, "flat", "IMMINENT")),
    ((7, 5.0, 3.1, 0.3, 0.0, 0.0), (20, 25, "STABLE", 2, "flat", "SOON")),
    ((2, 0.0, 20.0, 0.41, 0.0, 0.0), (65, 0, "HIGH_RISK", 1, "flat", "SAFE")),
    ((2, 15.1, 20.0, 0.41, 0.0, 0.0), (65, 30, "MEDIUM_RISK", 2, "up", "SAFE")),
]


def test_risk_scores(spark):
    rows = [(str(i), AS_OF, AS_OF + dt.timedelta(days=c[0]) if c[0] else None, *c[1:]) for i, (c, _) in enumerate(SCORES)]
    frame = spark.createDataFrame(rows, "product string, last_date date, expiry_date date, trend_7d double, days30 double, "
                                        "volatility30 double, stockout double, demand_trend_pct double")
    got = {int(r["product"]): tuple(r)[1:] for r in D.score_risk(D.with_scores(frame)).collect()}
    assert got == {i: want for i, (_, want) in enumerate(SCORES)}
