"""Uploads and sales applied together, against a loop that takes one step after the other."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from stockpulse.operators import refresh as RF
from stockpulse.operators import uploads as UP
from stockpulse.operators import ledger as LG
from stockpulse.plans import stock, uploads

START = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
LINE = "upload_id long, uploaded_at timestamp, line_no long, product string, inventory long, price double, category string, expiry_date date, sale_date date, sales long, has_date_sales boolean, reject_reason string"


def _feed(seed):
    """A feed made up for the test: many steps in few hours, some at the same time."""
    rng = random.Random(seed)
    names = ["Hot", "Rice", "Dal", "New", "Late"]
    when = lambda: START + dt.timedelta(minutes=rng.choice([0, 30, 1500, 1501, 3000]) + rng.randint(0, 3))
    events = [(i, when(), "Hot" if rng.random() < 0.5 else rng.choice(names), rng.randint(1, 9), rng.choice(["SALE", "SALE", "RESTOCK"])) for i in range(300)]
    lines = []
    for upload in range(5):
        at, dated = when(), upload % 2 == 0
        for line in range(6):
            day = (START + dt.timedelta(days=rng.randint(-1, 3))).date()
            lines.append((upload, at, line + 2, rng.choice(names[:4]), rng.randint(-3, 30), float(rng.randint(1, 50)), "C", None, day if dated else None, rng.randint(0, 9), dated, None))
    return events, lines


def _loop(events, lines, products, batches, daily):
    stock_of, price = {p: q or 0 for p, _, q in products}, {p: x for p, x, _ in products}
    lots = {p: [] for p, _, _ in products} | {b[1]: [] for b in batches}
    for number, name, quantity, expiry in sorted(batches, key=lambda b: (b[3] or dt.date.min, b[0])):
        lots[name].append(quantity)
    rows, sold, fixes, refused = dict(daily), {}, set(), set()
    steps = [(at, 0, upload, None) for upload, at in {(r[0], r[1]) for r in lines}] + [(e[1], 1, e[0], e) for e in events]
    for at, kind, number, event in sorted(steps, key=lambda s: s[:3]):
        if kind == 0:
            mine = [r for r in lines if r[0] == number]
            for name, row in {r[3]: r for r in mine}.items():
                if name in stock_of and stock_of[name] != row[4]:
                    fixes.add((number, name, row[4] - stock_of[name]))
                stock_of[name], price[name], lots[name] = row[4], row[5], [row[4]]
            for r in mine:
                if r[10]:
                    rows[r[3], r[8]] = [r[9], r[4], r[5]]
            continue
        _, ts, name, quantity, side = event
        if name not in stock_of:
            refused.add(number)
            continue
        stock_of[name] = max(0, stock_of[name] + (quantity if side == "RESTOCK" else -quantity))
        row = rows.setdefault((name, ts.date()), [0, 0, price[name]])
        row[1] = stock_of[name]
        if side == "SALE":
            row[0] += quantity
            sold[name] = sold.get(name, 0) + quantity
            left = quantity
            for i, held in enumerate(lots.get(name, [])):
                taken = min(left, max(0, held))
                lots[name][i], left = held - taken, left - taken
    return stock_of, price, {p: sum(q) for p, q in lots.items() if q}, {k: tuple(v) for k, v in rows.items()}, sold, fixes, refused


@pytest.mark.parametrize("seed", [1, 2])
def test_refresh_equals_one_step_after_the_other(spark, seed):
    events, lines = _feed(seed)
    products = [("Hot", 5.0, 12), ("Rice", 6.0, None), ("Dal", 7.0, 3), ("Still", 8.0, None)]
    batches = [(1, "Hot", 5, None), (2, "Hot", 9, dt.date(2025, 7, 9)), (3, "Hot", 0, None), (4, "Dal", 2, None), (5, "Still", 4, None)]
    daily = {("Hot", dt.date(2025, 7, 1)): [3, 4, 5.5], ("Still", dt.date(2025, 7, 1)): [1, 2, 3.0]}
    table = spark.createDataFrame([(p, "C", x, q) for p, x, q in products], "product_name string, category string, price double, current_inventory long")
    accepted = UP.accepted_lines(spark.createDataFrame(lines, LINE))
    pos = spark.createDataFrame(events + events[:9], "txn_id long, ts timestamp, product_name string, quantity long, transaction_type string")
    ledger = LG.ledger_entries(pos, RF.known_products(table, accepted))
    pieces = RF.stock_pieces(RF.steps(ledger, accepted), table).cache()
    assert pieces.filter("product_name = 'Hot'").select("place.chunk").distinct().count() > 1
    stock_of, price, lots, rows, sold, fixes, refused = _loop(events, lines, products, batches, {k: list(v) for k, v in daily.items()})
    found = {r["product_name"]: (r["current_inventory"], r["price"], r["units_sold"]) for r in RF.next_products(table, accepted, pieces).collect()}
    assert found == {p: (stock_of[p], price[p], sold.get(p, 0)) for p in stock_of}
    assert {e[0] for e in events} - {r["txn_id"] for r in ledger.collect()} == refused
    held = RF.next_batches(spark.createDataFrame([(*b, None) for b in batches], "batch_id long, product_name string, quantity long, expiry_date date, entry_date date"), accepted, pieces)
    assert {r[0]: r[1] for r in held.groupBy("product_name").sum("quantity").collect()} == lots
    assert {(r["upload_id"], r["product_name"], r["quantity"]) for r in RF.adjustments(pieces).collect()} == fixes
    history = spark.createDataFrame([(*k, *v) for k, v in daily.items()], "product_name string, sale_date date, sales long, inventory long, price double")
    assert {(r[0], r[1]): tuple(r)[2:] for r in RF.next_daily(history, accepted, pieces).collect()} == rows


def test_uploads_alone_and_events_alone_equal_their_own_jobs(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.01"
    tables = stock.StoreTables

    def without(*names):
        class Some(tables):
            def __getattr__(self, name):
                table = tables.__getattr__(self, name)
                return table.limit(0) if name in names else table
        return Some

    monkeypatch.setattr(stock, "StoreTables", without("upload_files", "upload_lines"))
    alone = {r["product_name"]: (r["current_inventory"], r["units_sold"]) for r in stock.store_refresh(spark, root).collect()}
    monkeypatch.setattr(stock, "StoreTables", tables)
    assert alone == {r["product_name"]: (r["closing_inventory"], r["units_sold"]) for r in stock.apply_transactions(spark, root).collect()}
    monkeypatch.setattr(stock, "StoreTables", without("pos_transactions"))
    alone = {r["product_name"]: (r["current_inventory"], r["price"], r["category"]) for r in stock.store_refresh(spark, root).collect()}
    assert alone == {r["product_name"]: (r["current_inventory"] or 0, r["price"], r["category"]) for r in uploads.upsert_products(spark, root).collect()}
