"""Streams equal their batch definitions, across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockpulse.operators import ledger as LG
from stockpulse.operators import questions as QS
from stockpulse.streaming import batches as SB
from stockpulse.streaming import pos as SP
from stockpulse.streaming import questions as SQ
from stockpulse.streaming import uploads as SU


def _land(src: str, dest: str, parts: int, order: str, only: range | None = None) -> None:
    """Write a table as ``parts`` files in arrival order (only the parts in ``only``)."""
    table = pq.read_table(src).sort_by(order)
    n = table.num_rows
    step = (n + parts - 1) // parts
    os.makedirs(dest, exist_ok=True)
    for i in only if only is not None else range(parts):
        pq.write_table(table.slice(i * step, step), f"{dest}/part-{i:03d}.parquet")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


@pytest.fixture(scope="module")
def feed(data_dir):
    return f"{data_dir}/sf0.01"


def _two_runs(spark, scratch, feed, start, parts=6):
    land, out, ck = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ck"
    pm = spark.read.parquet(f"{feed}/product_master.parquet")
    src = f"{feed}/pos_transactions.parquet"
    _land(src, land, parts, "txn_id", range(0, parts // 2))
    _run(start(SP.read_events(spark, land, max_files=1), pm, out, ck))
    _land(src, land, parts, "txn_id", range(parts // 2, parts))
    _run(start(SP.read_events(spark, land, max_files=1), pm, out, ck))
    return pm, spark.read.parquet(src), out


def test_stock_stream_equals_batch_after_restart(spark, scratch, feed):
    pm, pos, out = _two_runs(spark, scratch, feed, SP.start_stock_balance)
    ck = f"{scratch}/ck"
    streamed = {r["product_name"]: r["closing_inventory"] for r in SP.closing_balances(spark, out, ck, pm).collect()}
    bal = LG.floored_balances(LG.ledger_entries(pos, pm), pm)
    batch = {r["product_name"]: r["closing_inventory"] for r in LG.apply_transactions(bal, pm).collect()}
    assert streamed == batch
    alerts_stream = sorted(r["txn_id"] for r in SP.stockout_alert_rows(spark, out, ck, pm).collect())
    alerts_batch = sorted(r["txn_id"] for r in LG.stockout_alerts(bal).collect())
    assert alerts_stream == alerts_batch


def test_ledger_stream_equals_batch_after_restart(spark, scratch, feed):
    pm, pos, out = _two_runs(spark, scratch, feed, SP.start_ledger)
    cols = ["txn_id", "ts", "product_name", "transaction_type", "signed_quantity"]
    streamed = spark.read.parquet(f"{out}/ledger").select(*cols)
    batch = LG.ledger_entries(pos, pm).select(*cols)
    assert _rows(streamed) == _rows(batch)
    rej_cols = ["txn_id", "product_name", "quantity", "transaction_type", "reason"]
    rej_stream = spark.read.parquet(f"{out}/rejected").select(*rej_cols)
    rej_batch = LG.rejected_transactions(pos, pm).select(*rej_cols)
    assert _rows(rej_stream) == _rows(rej_batch)


def test_daily_sales_stream_equals_batch_after_restart(spark, scratch, feed):
    pm, pos, out = _two_runs(spark, scratch, feed, SP.start_daily_sales)
    streamed = SP.latest_daily_sales(spark, out)
    ledger = LG.ledger_entries(pos, pm).where(F.col("transaction_type") == "SALE")
    batch = ledger.groupBy("product_name", F.to_date("ts").alias("sale_day")).agg(
        F.sum(-F.col("signed_quantity")).alias("units_sold"))
    assert _rows(streamed.select("product_name", "sale_day", "units_sold")) == _rows(batch)


def test_question_tags_stream_equals_batch(spark, scratch, feed):
    land = f"{scratch}/q"
    _land(f"{feed}/shopper_questions.parquet", land, 4, "asked_at", range(0, 2))
    _run(SQ.start_question_tags(SQ.read_questions(spark, land, max_files=1), f"{scratch}/tags", f"{scratch}/ck"))
    _land(f"{feed}/shopper_questions.parquet", land, 4, "asked_at", range(2, 4))
    _run(SQ.start_question_tags(SQ.read_questions(spark, land, max_files=1), f"{scratch}/tags", f"{scratch}/ck"))
    streamed = spark.read.parquet(f"{scratch}/tags")
    batch = QS.tag_questions(spark.read.parquet(f"{feed}/shopper_questions.parquet"))
    assert _rows(streamed.select("question_id", "intent", "price_change_pct")) == _rows(batch)


def test_late_questions_are_tagged_once(spark, scratch):
    # questions made up for the test; the newest come first, and each file repeats one of the file before
    asked = [(i, dt.datetime(2024, 3, 30) - dt.timedelta(days=3 * i), f"reduce price by {i}") for i in range(8)]
    land, tags = f"{scratch}/q", f"{scratch}/tags"
    for run, checkpoint in enumerate(["ck", "ck", "other"]):
        for i in range(4 * run, min(4 * run + 4, 8)):
            part = spark.createDataFrame(asked[max(0, i - 1):i + 1], "question_id long, asked_at timestamp, text string")
            part.coalesce(1).write.mode("append").parquet(land)
        _run(SQ.start_question_tags(SQ.read_questions(spark, land, max_files=1), tags, f"{scratch}/{checkpoint}"))
        assert _rows(spark.read.parquet(tags)) == _rows(QS.tag_questions(spark.read.parquet(land)))


def test_upload_merge_stream_equals_batch_after_restart(spark, scratch, feed):
    from stockpulse.operators import uploads as UP

    land, out, ck = f"{scratch}/files", f"{scratch}/out", f"{scratch}/ck"
    files_src = f"{feed}/upload_files.parquet"
    lines = spark.read.parquet(f"{feed}/upload_lines.parquet")
    pm = spark.read.parquet(f"{feed}/product_master.parquet").select(
        "product_name", "category", "price", "current_inventory")
    n = pq.read_table(files_src).num_rows
    _land(files_src, land, n, "uploaded_at", range(0, 1))
    _run(SU.start_upload_merge(SU.read_upload_files(spark, land, max_files=1), lambda: lines, pm, out, ck))
    _land(files_src, land, n, "uploaded_at", range(1, n))
    _run(SU.start_upload_merge(SU.read_upload_files(spark, land, max_files=1), lambda: lines, pm, out, ck))
    streamed = SU.current_products(spark, out, pm)
    files = spark.read.parquet(files_src)
    acc = UP.accepted_lines(UP.clean_upload_lines(UP.normalize_upload_columns(files, lines)))
    assert _rows(streamed) == _rows(UP.upsert_products(pm, acc))


def test_rescore_stream_equals_batch_after_restart(spark, scratch, feed):
    from stockpulse.operators import decisions as D
    from stockpulse.operators import features as FT
    from stockpulse.operators import history as HI
    from stockpulse.plans import analytics as A
    from stockpulse.plans import streams as ST
    from stockpulse.sources.tables import StoreTables

    land, out, ck = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ck"
    t = StoreTables(spark, feed)
    src = f"{feed}/pos_transactions.parquet"
    score = ST.summary_for(spark, feed)
    _land(src, land, 4, "txn_id", range(0, 2))
    _run(SP.start_rescore(SP.read_events(spark, land, max_files=1), t.product_master, score, out, ck))
    _land(src, land, 4, "txn_id", range(2, 4))
    _run(SP.start_rescore(SP.read_events(spark, land, max_files=1), t.product_master, score, out, ck))
    streamed = SP.latest_by_batch(spark, f"{out}/summary", "product")
    ledger = LG.ledger_entries(t.pos_transactions, t.product_master)
    daily = LG.roll_daily(HI.build_daily(t.store_history), LG.floored_balances(ledger, t.product_master), t.product_master)
    decided = D.with_decisions(FT.product_features(HI.analysis_view(daily, t.product_master, t.stock_batches)), A.AS_OF)
    cols = ["product", "risk_level", "days_of_stock", "demand_trend_pct", "pricing_action", "suggested_price", "expiry_risk"]
    batch = A.summary(decided, t.competitor_quotes).join(
        ledger.select(F.col("product_name").alias("product")).distinct(), "product", "left_semi").select(*cols)
    assert _rows(streamed.select(*cols)) == _rows(batch)


def test_stock_stream_keeps_rejected_events_and_opening_stock(spark, scratch):
    # a feed made up for the test, in which every event fails a check
    products = spark.createDataFrame([("Rice", "Grain", 5.0, 8)], "product_name string, category string, price double, current_inventory long")
    spark.sql("""select 1L txn_id, timestamp'2025-07-01 10:00:00' ts, 'Rice' product_name, 0L quantity, 'SALE' transaction_type
                 union all select 2L, timestamp'2025-07-01 11:00:00', 'Salt', 1L, 'SALE'""").write.parquet(f"{scratch}/land")
    _run(SP.start_stock_balance(SP.read_events(spark, f"{scratch}/land"), products, f"{scratch}/out", f"{scratch}/ck"))
    rejected = SP.committed_rows(spark, f"{scratch}/out/rejected", f"{scratch}/ck")
    assert sorted((r["txn_id"], r["reason"]) for r in rejected.collect()) == [(1, "bad_quantity"), (2, "unknown_product")]
    closing = SP.closing_balances(spark, f"{scratch}/out", f"{scratch}/ck", products).collect()
    assert [(r["product_name"], r["closing_inventory"]) for r in closing] == [("Rice", 8)]


def test_upload_stream_reads_lines_that_land_later(spark, scratch):
    # two stock sheets made up for the test; the second one lands after the stream has started
    products = spark.createDataFrame([("Rice", "Grain", 5.0, 8)], "product_name string, category string, price double, current_inventory long")
    files = "upload_id long, uploaded_at timestamp, file_name string, headers array<string>"

    def land(i, cells):
        spark.createDataFrame([(i, dt.datetime(2025, 7, i), f"{i}.csv", ["item", "qty", "price"])], files).write.mode("append").parquet(f"{scratch}/files")
        spark.createDataFrame([(i, 2, cells)], "upload_id long, line_no long, cells array<string>").write.mode("append").parquet(f"{scratch}/lines")

    for i, cells in ((1, ["Rice", "3", "4"]), (2, ["Salt", "7", "2"])):
        land(i, cells)
        if i == 1:
            source = SU.read_upload_files(spark, f"{scratch}/files")
        _run(SU.start_upload_merge(source, lambda: spark.read.parquet(f"{scratch}/lines"), products, f"{scratch}/out", f"{scratch}/ck"))
    now = {r["product_name"]: r["current_inventory"] for r in SU.current_products(spark, f"{scratch}/out", products).collect()}
    assert now == {"Rice": 3, "Salt": 7}


def test_events_that_the_watermark_drops_are_kept(spark, scratch):
    # a feed made up for the test: one event in each file, most of them in time
    days = [10, 9, 1, 20, 18, 11, 16]
    products = spark.createDataFrame([("Rice", "Grain", 5.0, 8)], "product_name string, category string, price double, current_inventory long")
    for run in (range(4), range(4, 7)):
        for i in run:
            spark.createDataFrame([(i, dt.datetime(2025, 7, days[i], 12, tzinfo=dt.timezone.utc), "Rice", 1, "SALE")],
                                  "txn_id long, ts timestamp, product_name string, quantity long, transaction_type string").coalesce(1).write.mode("append").parquet(f"{scratch}/land")
        for start, name in ((lambda e, o, c: SP.start_daily_sales(e, products, o, c), "ck"), (SP.start_late_events, "late")):
            _run(start(SP.read_events(spark, f"{scratch}/land", max_files=1), f"{scratch}/out", f"{scratch}/{name}"))
    sold = {r["sale_day"].day for r in SP.latest_daily_sales(spark, f"{scratch}/out").collect()}
    late = {r["ts"].astimezone(dt.timezone.utc).day for r in spark.read.parquet(f"{scratch}/out/late").collect()}
    assert late == {1, 11, 16} and set(days) - sold <= late and set(days) - sold


def test_merged_runs_hold_the_newest_row_of_each_key(spark, scratch, monkeypatch):
    monkeypatch.setattr(SB, "FAN", 3)
    # batches made up for the test; batch i sets keys i % 3 and i, and batch 5 is empty
    schema, key, newest = "product_name string, chunk long, v long", ["product_name", "chunk"], {}
    for i in range(11):
        rows = [] if i == 5 else [(f"p{i % 3}", 0, i), (f"p{i}", 1, i)]
        newest |= {(name, chunk): v for name, chunk, v in rows}
        SB.add_run(spark.createDataFrame(rows, schema).coalesce(1), f"{scratch}/runs", i, schema, key)
    runs = SB.runs_upto(10)
    assert runs == [(0, 10), (0, 9), (2, 0)]
    got = {(r["product_name"], r["chunk"]): r["v"] for r in SB.read_runs(spark, f"{scratch}/runs", runs, schema, key).collect()}
    assert got == newest


def test_runs_hold_every_batch_once():
    for upto in range(700):
        covered = [b for level, run in SB.runs_upto(upto) for b in range(run * 8**level, (run + 1) * 8**level)]
        assert sorted(covered) == list(range(upto + 1))
        assert len(SB.runs_upto(upto)) <= 7 * 4


def test_a_finished_batch_that_runs_again_is_not_applied_twice(spark, scratch):
    # two files made up for the test; the second run finds its last batch finished, but not committed
    applied = []
    for i in range(2):
        spark.range(i, i + 1).coalesce(1).write.mode("append").parquet(f"{scratch}/land")
    source = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/land")
    for _ in range(2):
        _run(SB.start(source, lambda batch, batch_id: applied.append((batch_id, batch.count())), f"{scratch}/ck"))
        assert applied == [(0, 1), (1, 1)] and SB.committed_batch(spark, f"{scratch}/ck") == 1
        for name in ("1", ".1.crc"):
            if os.path.exists(f"{scratch}/ck/commits/{name}"):
                os.remove(f"{scratch}/ck/commits/{name}")
