"""The ledger's closed forms equal step-by-step loops."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stockpulse.operators import ledger as LG

T0 = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
POS_SCHEMA = "txn_id long, ts timestamp, product_name string, quantity long, transaction_type string"
PRODUCTS_SCHEMA = "product_name string, category string, price double, current_inventory long"
BATCH_SCHEMA = "batch_id long, product_name string, quantity long, expiry_date date, entry_date date"


def _random_feed(seed: int, n_products: int = 40):
    rnd = random.Random(seed)
    products, events = [], []
    txn = 0
    for p in range(n_products):
        name = f"P{p:03d}"
        opening = rnd.choice([None, 0, 5, 20, 100])
        products.append((name, "X", 10.0, opening))
        for _ in range(rnd.randint(0, 60)):
            txn += 1
            ts = T0 + dt.timedelta(seconds=rnd.randint(0, 6 * 3600))
            kind = rnd.choice(["SALE", "SALE", "RESTOCK", "sale", None])
            qty = rnd.choice([1, 2, 5, 9, 30, 0, -3])
            events.append((txn, ts, name, qty, kind))
            if rnd.random() < 0.05:
                events.append((txn, ts, name, qty, kind))
    # an unknown product
    events.append((txn + 1, T0, "Nobody", 4, "SALE"))
    return products, events


def _loop(products, events):
    """Reference: apply accepted events one by one in (ts, txn_id) order."""
    opening = {p: (inv or 0) for p, _, _, inv in products}
    seen, accepted = set(), []
    for e in events:
        if e[0] in seen:
            continue
        seen.add(e[0])
        txn, ts, name, qty, kind = e
        if qty > 0 and kind in ("SALE", "RESTOCK") and name in opening:
            accepted.append((ts, txn, name, -qty if kind == "SALE" else qty))
    accepted.sort()
    bal = dict(opening)
    out = {}
    for ts, txn, name, d in accepted:
        before = bal[name]
        bal[name] = max(0, before + d)
        out[txn] = (before, bal[name])
    return out, bal


@pytest.mark.parametrize("seed,chunk", [(1, 600), (2, 60), (3, 3600), (4, 86400)])
def test_floored_balance_equals_loop(spark, seed, chunk):
    products, events = _random_feed(seed)
    pm = spark.createDataFrame(products, PRODUCTS_SCHEMA)
    pos = spark.createDataFrame(events, POS_SCHEMA)
    ledger = LG.ledger_entries(pos, pm)
    hours = LG.combine_chunks(LG.chunk_scan(ledger, chunk), pm)
    bal = LG.floored_balances(ledger, pm, partitions=seed * 7)
    assert sorted(map(str, hours.collect())) == sorted(map(str, bal.collect()))
    got = {r["txn_id"]: (r["balance_before"], r["balance_after"]) for r in bal.collect()}
    expected, closing = _loop(products, events)
    assert got == expected
    summary = {r["product_name"]: r["closing_inventory"] for r in LG.apply_transactions(bal, pm).collect()}
    assert summary == closing


def test_worked_example(spark):
    pm = spark.createDataFrame([("Rice", "X", 50.0, 10)], PRODUCTS_SCHEMA)
    evs = [(1, T0, "Rice", 4, "SALE"), (2, T0 + dt.timedelta(minutes=1), "Rice", 9, "SALE"),
           (3, T0 + dt.timedelta(minutes=2), "Rice", 5, "RESTOCK"), (4, T0 + dt.timedelta(minutes=3), "Rice", 2, "SALE")]
    bal = LG.floored_balances(LG.ledger_entries(spark.createDataFrame(evs, POS_SCHEMA), pm), pm)
    assert [r["balance_after"] for r in bal.orderBy("txn_id").collect()] == [6, 0, 5, 3]
    day = LG.daily_stock_ledger(bal).first()
    assert (day["opening"], day["closing"], day["sold"], day["restocked"]) == (10, 3, 15, 5)
    alerts = [r["txn_id"] for r in LG.stockout_alerts(bal).collect()]
    assert alerts == [2]


def test_rejections_report_first_failing_check(spark):
    pm = spark.createDataFrame([("Rice", "X", 50.0, 10)], PRODUCTS_SCHEMA)
    evs = [(1, T0, "Rice", 0, "RETURN"), (2, T0, "Rice", 3, " SALE"), (3, T0, "rice", 3, "SALE"),
           (4, T0, "Rice", 3, None), (5, T0, "Rice", 3, "SALE"), (5, T0, "Rice", 3, "SALE")]
    pos = spark.createDataFrame(evs, POS_SCHEMA)
    rej = {r["txn_id"]: r["reason"] for r in LG.rejected_transactions(pos, pm).collect()}
    assert rej == {1: "bad_quantity", 2: "bad_type", 3: "unknown_product", 4: "bad_type"}
    assert [r["txn_id"] for r in LG.ledger_entries(pos, pm).collect()] == [5]


def _deplete_loop(batches, sold):
    """Reference: take units one at a time from the first-expiring non-empty batch."""
    out = {}
    by_product = {}
    for b in batches:
        by_product.setdefault(b[1], []).append(list(b))
    for name, rows in by_product.items():
        left = sold.get(name, 0)
        order = sorted(rows, key=lambda r: (r[3] is not None, r[3] or dt.date.min, r[0]))
        for r in order:
            if r[2] > 0:
                take = min(r[2], left)
                r[2] -= take
                left -= take
            out[r[0]] = r[2]
    return out


@pytest.mark.parametrize("seed", [7, 8, 9])
def test_depletion_equals_unit_loop(spark, seed):
    rnd = random.Random(seed)
    batches, sold_rows = [], []
    bid = 0
    for p in range(30):
        name = f"P{p:02d}"
        for _ in range(rnd.randint(0, 5)):
            bid += 1
            exp = rnd.choice([None, dt.date(2025, 7, rnd.randint(1, 20))])
            batches.append((bid, name, rnd.choice([0, 2, 5, 8, 40]), exp, dt.date(2025, 6, 1)))
        sold_rows.append((name, rnd.randint(0, 60)))
    ledger = spark.createDataFrame(
        [(i, T0, n, "SALE", -s) for i, (n, s) in enumerate(sold_rows) if s > 0],
        "txn_id long, ts timestamp, product_name string, transaction_type string, signed_quantity long",
    )
    got = {r["batch_id"]: r["quantity"] for r in LG.deplete_batches(spark.createDataFrame(batches, BATCH_SCHEMA), ledger).collect()}
    assert got == _deplete_loop(batches, dict(sold_rows))


def test_depletion_worked_example(spark):
    b = [(1, "R", 2, None, dt.date(2025, 1, 1)), (2, "R", 5, dt.date(2025, 1, 10), dt.date(2025, 1, 1)),
         (3, "R", 8, dt.date(2025, 1, 20), dt.date(2025, 1, 1))]
    ledger = spark.createDataFrame([(1, T0, "R", "SALE", -9)],
                                   "txn_id long, ts timestamp, product_name string, transaction_type string, signed_quantity long")
    got = {r["batch_id"]: r["quantity"] for r in LG.deplete_batches(spark.createDataFrame(b, BATCH_SCHEMA), ledger).collect()}
    assert got == {1: 0, 2: 0, 3: 6}


def test_daily_carry_equals_one_pass(spark):
    products, events = _random_feed(11)
    # spread events over several days
    events = [(t, ts + dt.timedelta(days=t % 5), n, q, k) for (t, ts, n, q, k) in events]
    pm = spark.createDataFrame(products, PRODUCTS_SCHEMA)
    bal = LG.floored_balances(LG.ledger_entries(spark.createDataFrame(events, POS_SCHEMA), pm), pm)
    days = LG.daily_stock_ledger(bal).orderBy("product_name", "day").collect()
    _, closing = _loop(products, events)
    last = {}
    prev = {}
    for r in days:
        if r["product_name"] in prev:
            assert r["opening"] == prev[r["product_name"]]
        prev[r["product_name"]] = r["closing"]
        last[r["product_name"]] = r["closing"]
    for name, c in last.items():
        assert c == closing[name]


@pytest.mark.parametrize("seed", [21, 22])
def test_chunk_positions_equal_event_level_days(spark, seed):
    products, events = _random_feed(seed)
    events = [(t, ts + dt.timedelta(days=t % 4, hours=t % 7), n, q, k) for (t, ts, n, q, k) in events]
    pm = spark.createDataFrame(products, PRODUCTS_SCHEMA)
    ledger = LG.ledger_entries(spark.createDataFrame(events, POS_SCHEMA), pm)
    sold = F.when(F.col("signed_quantity") < 0, -F.col("signed_quantity")).otherwise(F.lit(0).cast("long"))
    summaries = LG.chunk_scan(ledger).groupBy("product_name", "chunk").agg(
        F.sum("signed_quantity").alias("D"), F.min("L").alias("m"), F.sum(sold).alias("sold"))
    got = {(r["product_name"], r["day"]): (r["sold"], r["closing"]) for r in LG.chunk_positions(summaries, pm).collect()}
    want = {(r["product_name"], r["day"]): (r["sold"], r["closing"])
            for r in LG.daily_stock_ledger(LG.floored_balances(ledger, pm)).collect()}
    assert got == want
