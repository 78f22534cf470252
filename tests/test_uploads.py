"""Upload mapping, cleaning and in-order application on small built files."""

from __future__ import annotations

import datetime as dt

from stockpulse.operators import history as HI
from stockpulse.operators import uploads as UP

FILES = "upload_id long, uploaded_at timestamp, file_name string, headers array<string>"
LINES = "upload_id long, line_no long, cells array<string>"
PRODUCTS = "product_name string, category string, price double, current_inventory long"
T = dt.datetime(2025, 7, 10, 9, 0, tzinfo=dt.timezone.utc)


def _clean(spark, files, lines):
    f = spark.createDataFrame(files, FILES)
    ln = spark.createDataFrame(lines, LINES)
    return f, UP.clean_upload_lines(UP.normalize_upload_columns(f, ln))


def test_aliases_and_bad_cells(spark):
    # uploads in these tests are made up for the test, with deliberately bad cells
    files = [(1, T, "a.csv", [" Item ", "QTY", "Cost"])]
    lines = [(1, 2, ["Rice", "12.7", "abc"]), (1, 3, ["Oats", "1,200", "₹45"]), (1, 4, ["  ", "3", "2.5"]),
             (1, 5, ["Dal"]), (1, 5, ["Dal"])]
    _, clean = _clean(spark, files, lines)
    rows = {r["line_no"]: r for r in clean.collect()}
    assert len(rows) == 4
    r = rows[2]
    assert (r["product"], r["inventory"], r["price"], r["category"]) == ("Rice", 12, 0.0, "General")
    assert (rows[3]["inventory"], rows[3]["price"]) == (0, 0.0)
    assert rows[4]["reject_reason"] == "missing_product"
    assert (rows[5]["price"], rows[5]["inventory"], rows[5]["reject_reason"]) == (0.0, 0, None)
    assert rows[2]["sales"] is None


def test_leftmost_alias_wins_and_dates(spark):
    files = [(1, T, "a.csv", ["name", "Product", "stock", "price", "Expiry", "Date", "sold", "cat"])]
    lines = [(1, 2, ["A", "B", " 7 ", "-3", "2025-07-20 00:00:00", "20/07/2025", "4.9", ""])]
    _, clean = _clean(spark, files, lines)
    r = clean.first()
    assert r["product"] == "A"
    assert (r["inventory"], r["price"], r["sales"]) == (7, -3.0, 4)
    assert r["expiry_date"] == dt.date(2025, 7, 20) and r["sale_date"] is None
    assert r["category"] is None


def test_missing_required_column_rejects_file(spark):
    files = [(1, T, "a.csv", ["Item", "Qty"]), (2, T, "b.csv", ["Item", "Qty", "Price"])]
    lines = [(1, 2, ["A", "1"]), (2, 2, ["", "1", "2"])]
    f, clean = _clean(spark, files, lines)
    rej = {(r["upload_id"], r["line_no"]): (r["reason"], r["missing"]) for r in UP.upload_rejects(f, clean).collect()}
    assert rej == {(1, None): ("missing_column", ["price"]), (2, 2): ("missing_product", [])}


def test_upserts_adjustments_and_batches_follow_upload_order(spark):
    files = [(2, T + dt.timedelta(days=1), "late.csv", ["Item", "Qty", "Price", "Expiry"]),
             (1, T, "early.csv", ["Item", "Qty", "Price", "Category"])]
    lines = [(1, 2, ["Rice", "12", "50", "Grain"]), (1, 3, ["Rice", "15", "55", "Grain"]), (1, 4, ["New", "4", "9", ""]),
             (2, 2, ["Rice", "11", "56", "2025-08-01"]), (2, 3, ["Salt", "20", "5", "bad"])]
    master = spark.createDataFrame([("Rice", "Old", 40.0, 20), ("Salt", None, 5.0, None), ("Keep", "K", 1.0, 3)], PRODUCTS)
    f, clean = _clean(spark, files, lines)
    acc = UP.accepted_lines(clean)
    prods = {r["product_name"]: tuple(r)[1:] for r in UP.upsert_products(master, acc).collect()}
    assert prods == {"Rice": ("General", 56.0, 11), "New": (None, 9.0, 4), "Salt": ("General", 5.0, 20), "Keep": ("K", 1.0, 3)}
    adj = {(r["upload_id"], r["product_name"]): r["quantity"] for r in UP.stock_adjustments(master, acc).collect()}
    # early file: Rice 20 -> 15; late file: Rice 15 -> 11, Salt (null reads 0) -> 20; New is new
    assert adj == {(1, "Rice"): -5, (2, "Rice"): -4, (2, "Salt"): 20}
    batches = spark.createDataFrame([(1, "Rice", 5, None, dt.date(2025, 1, 1)), (2, "Keep", 3, None, dt.date(2025, 1, 1))],
                                    "batch_id long, product_name string, quantity long, expiry_date date, entry_date date")
    got = sorted(tuple(r) for r in UP.replace_batches(batches, acc).collect())
    assert got == sorted([("Keep", 3, None, dt.date(2025, 1, 1)), ("Rice", 11, dt.date(2025, 8, 1), dt.date(2025, 7, 11)),
                          ("New", 4, None, dt.date(2025, 7, 10)), ("Salt", 20, None, dt.date(2025, 7, 11))])
    report = {r["upload_id"]: tuple(r)[1:] for r in UP.upload_report(f, clean, UP.stock_adjustments(master, acc)).collect()}
    assert report == {1: ("applied", 2, 1, 0), 2: ("applied", 2, 2, 0)}


def test_seed_first_wins_upload_last_wins(spark):
    seed = spark.createDataFrame(
        [(1, dt.date(2025, 1, 1), "Rice", "G", 3, 10, 5.0), (2, dt.date(2025, 1, 1), "Rice", "G", 8, 9, 5.0),
         (3, None, "Rice", "G", 1, 1, 1.0), (4, dt.date(2025, 1, 2), None, "G", 1, 1, 1.0),
         (5, dt.date(2025, 1, 2), "Rice", None, None, None, None)],
        "row_seq long, sale_date date, product_name string, category string, units_sold long, inventory_level long, price double",
    )
    daily = HI.build_daily(seed)
    rows = {r["sale_date"]: tuple(r)[2:] for r in daily.collect()}
    assert rows == {dt.date(2025, 1, 1): (3, 10, 5.0), dt.date(2025, 1, 2): (0, 0, 0.0)}
    files = [(1, T, "h.csv", ["Item", "Qty", "Price", "Date", "Sales"])]
    lines = [(1, 2, ["Rice", "9", "6", "2025-01-01", "3"]), (1, 3, ["Rice", "7", "6", "2025-01-01", "8"])]
    _, clean = _clean(spark, files, lines)
    up = {r["sale_date"]: tuple(r)[2:] for r in UP.upsert_daily(daily, UP.accepted_lines(clean)).collect()}
    assert up[dt.date(2025, 1, 1)] == (8, 7, 6.0)
    products = {r["product_name"]: tuple(r)[1:] for r in HI.seed_products(seed).collect()}
    assert products == {"Rice": ("G", 0.0, 0)}


def test_applying_same_files_twice_changes_nothing(spark, data_dir):
    from stockpulse.sources.tables import StoreTables
    t = StoreTables(spark, f"{data_dir}/sf0.01")
    acc = UP.accepted_lines(UP.clean_upload_lines(UP.normalize_upload_columns(t.upload_files, t.upload_lines)))
    once = UP.upsert_products(t.product_master, acc)
    twice = UP.upsert_products(once, acc)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    last = acc.orderBy(acc["uploaded_at"].desc(), acc["upload_id"].desc()).first()["upload_id"]
    # the last file, applied again to the table it produced, adjusts nothing
    assert UP.stock_adjustments(once, acc.where(f"upload_id = {last}")).count() == 0
