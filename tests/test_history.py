"""Seed import, history view and per-product statistics against plain Python over a small made-up store."""

from __future__ import annotations

import datetime as dt
import random
from statistics import mean, pstdev, stdev

import pytest

from stockpulse.operators import features as FT
from stockpulse.operators import history as HI
from stockpulse.operators import ledger as LG

D0 = dt.date(2025, 1, 1)
SEED = "row_seq long, sale_date date, product_name string, category string, units_sold long, inventory_level long, price double"
DAILY = "product_name string, sale_date date, sales long, inventory long, price double"
PRODUCTS = "product_name string, category string, price double, current_inventory long"
BATCHES = "batch_id long, product_name string, quantity long, expiry_date date, entry_date date"


@pytest.fixture(scope="module")
def store():
    """Rows by product, latest last: long, short, single and unsold histories, with gaps between dates."""
    rng = random.Random(11)
    rows = {name: [(D0 + dt.timedelta(days=2 * i + i // 9), rng.randint(0, 40), rng.randint(0, 300), rng.randint(50, 90) / 2) for i in range(n)]
            for name, n in {"long": 65, "Short": 9, "one": 1}.items()}
    rows["unsold"] = [(D0 + dt.timedelta(days=i), 0, 50, 3.0) for i in range(12)]
    return rows


@pytest.fixture(scope="module")
def view(spark, store):
    daily = spark.createDataFrame([(n, *r) for n, rows in store.items() for r in rows] + [("gone", D0, 1, 1, 1.0)], DAILY)
    products = spark.createDataFrame([(n, f"cat {n}", 1.0, 1) for n in store], PRODUCTS)
    batches = spark.createDataFrame([(1, "long", 0, dt.date(2025, 9, 3), D0), (2, "long", 5, dt.date(2025, 9, 8), D0), (3, "one", 5, None, D0)], BATCHES)
    return HI.analysis_view(daily, products, batches).cache()


def test_view_keeps_known_products_with_their_earliest_expiry(store, view):
    want = {(n, f"cat {n}", d, s, i, p, dt.date(2025, 9, 3) if n == "long" else None, s / (i or 1)) for n, rows in store.items() for d, s, i, p in rows}
    assert {tuple(r) for r in view.collect()} == want


def test_trailing_means(store, view):
    ratios = {(r["product"], r["date"]): (r["sales_velocity"], r["days_of_stock"]) for r in HI.stock_ratios(view).collect()}
    moving = {(r["product"], r["date"]): r["ma7"] for r in HI.moving_average(view).collect()}
    for name, rows in store.items():
        for at, (day, sales, stock, _) in enumerate(rows):
            level = mean(r[1] for r in rows[max(0, at - 6):at + 1])
            assert moving[name, day] == pytest.approx(level)
            assert ratios[name, day] == pytest.approx((sales / (stock or 1), stock / (level or 1)))


def test_statistics_of_the_latest_rows(store, view):
    features = FT.product_features(view).cache()
    metrics = {r["product"]: r for r in FT.current_metrics(features).collect()}
    spread = {r["product"]: r["price_volatility"] for r in FT.price_volatility(features).collect()}
    scores = {r["product"]: r["stockout_risk"] for r in FT.stockout_risk(features).collect()}
    risk = {r["product"]: r for r in FT.risk_metrics(features).collect()}
    for name, rows in store.items():
        day, sales, stock, price = rows[-1]
        assert tuple(metrics[name])[1:] == (day, price, stock, sales, pytest.approx(mean(r[1] for r in rows[-7:])))
        prices = [r[3] for r in rows[-7:]]
        assert spread[name] == pytest.approx(pstdev(prices) / mean(prices), abs=5.1e-4)
        month = rows[-30:]
        level, held = mean(r[1] for r in month), mean(r[2] for r in month)
        if level == 0:
            score = 0.0
        elif len(month) == 1:
            score = 1.0
        else:
            score = min(1, max(0, 0.5 - 0.2 * (held - level) / (stdev(r[1] for r in month) + 1e-6)))
        assert scores[name] == risk[name]["stockout_risk"] == pytest.approx(score)
        assert risk[name]["avg_sales"] == pytest.approx(level)
        assert risk[name]["days_of_stock"] == pytest.approx(stock / level if level else 999)
        if len(month) > 1:
            assert risk[name]["volatility"] == pytest.approx(stdev(r[1] for r in month) / level if level else 0)
            assert risk[name]["price_stability"] == pytest.approx(1 - stdev(r[3] for r in month) / mean(r[3] for r in month))
        else:
            assert risk[name]["volatility"] is None and risk[name]["price_stability"] is None


def test_forecast_totals_sum_the_daily_forecast(view):
    features = FT.product_features(view).cache()
    units = {}
    for r in FT.forecast_demand(features).collect():
        units.setdefault(r["product"], []).append(r["units"])
    trend = {r["product"]: r["demand_trend_pct"] for r in FT.demand_trend(features).collect()}
    for r in FT.forecast_totals(features).collect():
        assert (r["total_units"], r["daily_mean"]) == (sum(units[r["product"]]), pytest.approx(sum(units[r["product"]]) / 7)) and len(units[r["product"]]) == 7
        assert r["direction"] == ("increasing" if trend[r["product"]] > 0 else "decreasing")


def test_catalog_and_named_history(store, view):
    assert [(r["position"], r["product"]) for r in HI.product_catalog(view).orderBy("position").collect()] == list(enumerate(sorted(store), 1))
    assert {r["product"] for r in HI.product_history(view, ["SHORT", "One", "none"]).collect()} == {"Short", "one"}


def test_seed_becomes_products_batches_and_expiry_dates(spark):
    rows = [(1, D0, "Milk", "Dairy fresh", 3, 9, 5.0), (2, D0 + dt.timedelta(days=9), "Milk", "other", 4, None, None), (3, D0, "Milk", "Bakery", 5, 7, 6.0),
            (4, D0, "Rice", None, 1, 2, 3.0), (5, None, "Rice", "Dairy", 1, 8, 4.0), (6, D0, None, "dairy", 1, 1, 1.0)]
    rules = spark.createDataFrame([(3, "", 365), (1, "DAIRY", 7), (2, "BAKERY", 3)], "priority int, category_contains string, shelf_life_days int")
    seed = spark.createDataFrame(rows, SEED)
    expiry = {r["row_seq"]: (r["expiry_date"] - rows[r["row_seq"] - 1][1]).days for r in HI.assign_expiry(seed, rules).collect()}
    assert expiry == {1: 7, 2: 365, 3: 3, 4: 365, 6: 7}
    assert {tuple(r) for r in HI.seed_products(seed).collect()} == {("Milk", "Dairy fresh", 6.0, 7), ("Rice", None, 3.0, 2)}
    load = dt.date(2025, 7, 1)
    assert {tuple(r) for r in HI.opening_batches(seed, rules).collect()} == {
        ("Milk", 7, D0 + dt.timedelta(days=3), load), ("Rice", 2, D0 + dt.timedelta(days=365), load)}


def test_sales_fold_into_days_and_into_the_latest_row(spark, store, view):
    ledger = spark.createDataFrame([("Short", "SALE", -7), ("Short", "RESTOCK", 9), ("Short", "SALE", -500)], "product_name string, transaction_type string, signed_quantity long")
    day, sales, stock, _ = store["Short"][-1]
    found = {r["product"]: tuple(r)[1:] for r in LG.apply_sales_to_latest(FT.product_features(view), ledger).collect()}
    assert found["Short"] == (day, sales + 507, 0)
    assert found["one"] == store["one"][-1][:3]
    daily = spark.createDataFrame([("A", D0, 3, 4, 5.0), ("B", D0, 1, 1, 1.0)], DAILY)
    days = spark.createDataFrame([("A", D0, 6, 2), ("A", dt.date(2025, 1, 2), 0, 9)], "product_name string, day date, sold long, closing long")
    products = spark.createDataFrame([("A", "C", 7.5, 4)], PRODUCTS)
    assert {tuple(r) for r in LG.roll_days(daily, days, products).collect()} == {
        ("A", D0, 9, 2, 5.0), ("A", dt.date(2025, 1, 2), 0, 9, 7.5), ("B", D0, 1, 1, 1.0)}
