"""Orders, clearance prices, competitors' cuts and past risk levels against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import pytest

from helpers import HISTORY_SCHEMA, history, union_all
from stockpulse.operators import outlook as O
from stockpulse.operators import planning as P
from stockpulse.operators.features import product_features
from stockpulse.operators.scenarios import scenario_baseline

TODAY = dt.date(2024, 3, 1)
BATCHES = "batch_id long, product_name string, quantity long, expiry_date date, entry_date date"


def _day(n):
    return TODAY + dt.timedelta(days=n)


def _sell(batches, rate, until):
    """Units each batch leaves, and units sold in the first ``until`` days, batch after batch."""
    clock, left, sold = Fraction(0), {}, Fraction(0)
    for i, units, days in sorted(batches, key=lambda b: (b[2] is not None, b[2] or 0, b[0])):
        open_for = Fraction(units) / rate if days is None else max(Fraction(0), days - clock)
        taken = min(Fraction(units), rate * open_for)
        sold += min(taken, rate * max(Fraction(0), until - clock))
        clock += taken / rate
        left[i] = units - taken
    return left, sold


def test_clearance_finds_the_smallest_discount_that_sells_all_in_time(spark):
    rng, rows, rates, expected = random.Random(5), [], [("steady", 10.0, 100.0)], {"steady": (4.0, 10, 90.0, 0.0, 160.0)}
    rows.append((0, "steady", 24, _day(2), TODAY))
    for p in range(60):
        name, rate = f"p{p}", rng.randint(1, 12)
        mine = [(100 * (p + 1) + i, rng.randint(1, 60), rng.choice([None, -3, 0, 1, 5, 9, 20, 30, 31, 45])) for i in range(rng.randint(1, 5))]
        rows += [(i, name, units, None if days is None else _day(days), TODAY) for i, units, days in mine]
        rates.append((name, float(rate), 40.0))
        left, _ = _sell(mine, Fraction(rate), 0)
        risky = [i for i, _, days in mine if days is not None and 1 <= days <= 30 and left[i] >= Fraction(1, 100)]
        if not risky:
            continue
        until = max(days for i, _, days in mine if i in risky)
        _, before = _sell(mine, Fraction(rate), until)
        for pct in range(1, 51):
            after, sold = _sell(mine, Fraction(rate) * (100 + 2 * pct) / 100, until)
            if all(after[i] < Fraction(1, 200) for i in risky):
                break
        expected[name] = (float(sum(left[i] for i in risky)), pct, 40.0 * (100 - pct) / 100, float(sum(after[i] for i in risky)),
                          float(sold * 40 * (100 - pct) / 100 - before * 40))
    baseline = spark.createDataFrame(rates, "product string, q double, p double")
    got = {r[0]: tuple(r[1:]) for r in P.clearance_prices(spark.createDataFrame(rows, BATCHES), baseline, TODAY).collect()}
    assert got.keys() == expected.keys() and len(got) > 15
    for name, values in expected.items():
        assert got[name] == pytest.approx(values, abs=0.011), name


def test_orders_cover_the_forecast_but_not_what_would_spoil(spark):
    rules = spark.createDataFrame([(1, "DAIRY", 3), (9, "", 90)], "priority int, category_contains string, shelf_life_days int")
    milk = history(spark, "Milk", [10] * 14, 25, price=2.0).replace("GROCERIES", "Fresh dairy", "category")
    known = product_features(union_all([
        milk, history(spark, "Rice", [4] * 14, 50), history(spark, "Full", [4] * 14, 56), history(spark, "Unsold", [0] * 14, 0)]))
    # 2 of 12 units of milk spoil tomorrow; what expires after the days covered does not count
    batches = spark.createDataFrame([(1, "Milk", 12, _day(1), TODAY), (2, "Milk", 99, _day(4), TODAY), (3, "Rice", 3, _day(-1), TODAY)], BATCHES)
    waste = O.expiry_waste(batches, scenario_baseline(known), TODAY)
    got = {r[0]: tuple(r[1:]) for r in P.reorder_plan(known, waste, rules, TODAY).collect()}
    assert got == {"Milk": (3, 30, 23, 7, 14.0, _day(2)), "Rice": (14, 56, 47, 9, 900.0, _day(11))}


def test_competitor_cuts_equal_a_search_through_the_history(spark):
    rng, quotes, sold = random.Random(7), [], {}
    for p in range(12):
        days = sorted(rng.sample(range(40), rng.choice([1, 5, 30])))
        sold[f"p{p}"] = [(d, rng.randint(0, 9), float(rng.randint(5, 12))) for d in days]
        quotes += [(f"p{p}", c, _day(d), rng.choice([None, 0.0, 8.0, 9.0, 10.0, 11.0])) for c in "ab" for d in rng.sample(range(45), 12)]
    quotes += quotes[:20] + [("not sold here", "a", _day(1), 9.0), ("not sold here", "a", _day(2), 8.0)]
    rows = [(p, "X", _day(d), s, 1, price, None, 0.0) for p, days in sold.items() for d, s, price in days]
    got = P.competitor_price_cuts(spark.createDataFrame(quotes, "product_name string, competitor string, quote_date date, price double"),
                                  spark.createDataFrame(rows, HISTORY_SCHEMA)).collect()
    expected = {}
    for p, days in sold.items():
        for c in "ab":
            last = None
            for date, price in sorted({(q[2], q[3]) for q in quotes if q[:2] == (p, c) and q[3]}):
                if last and price < last:
                    before = [d for d in days if _day(d[0]) < date][-7:]
                    after = [d for d in days if _day(d[0]) >= date][:7]
                    expected[p, c, date] = (last, price, price < before[-1][2] if before else None,
                                            sum(d[1] for d in before) / len(before) if before else None,
                                            sum(d[1] for d in after) / len(after) if after else None)
                last = price
    assert {tuple(r[:3]): (r["old_price"], r["new_price"], r["undercuts"], r["sales_before"], r["sales_after"]) for r in got} == expected
    for r in got:
        loss = 0.7 * (r["old_price"] - r["new_price"]) / r["old_price"] * 100
        assert r["expected_change_pct"] == pytest.approx(-loss, abs=0.051) and r["verdict"] == ("MATCH_PRICE" if loss > 10 else "MONITOR")
        if r["sales_before"] and r["sales_after"] is not None:
            assert r["actual_change_pct"] == pytest.approx((r["sales_after"] / r["sales_before"] - 1) * 100, abs=0.051)
        else:
            assert r["actual_change_pct"] is None


def test_outcomes_are_counted_in_the_week_after_a_rule_fired(spark):
    rows = union_all([history(spark, "A", [2] * 7 + [4] * 7, 0, start=_day(0)), history(spark, "B", [5] * 3, 9, start=_day(7))])
    listings = spark.createDataFrame(
        [("A", _day(0), 1, "HIGH_RISK", 10, 2.0), ("A", _day(7), 1, "HIGH_RISK", 30, 2.0), ("B", _day(7), 1, "HIGH_RISK", 10, 5.0),
         ("B", _day(14), 1, "HIGH_RISK", 10, 5.0), ("B", _day(7), 4, "SAFE", 0, 0.0)],
        "product string, as_of date, risk_rule int, risk_level string, current_inventory long, avg7 double")
    got = {r[0]: tuple(r[1:]) for r in P.risk_backtest(listings, rows, TODAY).collect()}
    assert got[1][:2] == ("HIGH_RISK", 3)
    assert got[1][2:] == pytest.approx((200 / 3, 100 * 2 / 9, 100 * (14 + 28 + 15) / 50))
    assert got[4] == ("SAFE", 1, 0.0, None, None)
