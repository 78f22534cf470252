"""Stock jobs over a store folder: the point-of-sale ledger and its effects.

Query functions return lazy DataFrames.  ``run_transactions`` is the job that
writes the next version of every table the feed changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.operators import decisions as D
from stockpulse.operators import features as FT
from stockpulse.operators import history as HI
from stockpulse.operators import ledger as LG
from stockpulse.operators import refresh as RF
from stockpulse.operators import uploads as UP
from stockpulse.plans import analytics as A
from stockpulse.session import new_work_dir, written
from stockpulse.sources.tables import StoreTables


def _ledger(t: StoreTables) -> DataFrame:
    """Accepted point-of-sale events as signed movements."""
    return LG.ledger_entries(t.pos_transactions, t.product_master)


def _days(t: StoreTables) -> DataFrame:
    """Opening and closing stock and units moved per product and day with accepted events."""
    return LG.stock_days(_ledger(t), t.product_master)


def _balances(t: StoreTables) -> DataFrame:
    """Floored stock balance before and after every accepted event."""
    return LG.floored_balances(_ledger(t), t.product_master)


def ledger_entries(spark: SparkSession, root: str) -> DataFrame:
    """Accepted point-of-sale events (each txn_id once) as signed ledger movements."""
    return _ledger(StoreTables(spark, root))


def rejected_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Point-of-sale events that fail validation, with the first failing check."""
    t = StoreTables(spark, root)
    return LG.rejected_transactions(t.pos_transactions, t.product_master)


def running_stock(spark: SparkSession, root: str) -> DataFrame:
    """Stock balance after every accepted event, floored at zero at each step."""
    return LG.running_stock(_balances(StoreTables(spark, root)))


def daily_stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Opening and closing stock, units sold and restocked per product and day."""
    return _days(StoreTables(spark, root))


def roll_daily(spark: SparkSession, root: str) -> DataFrame:
    """The daily history with each day's sales and closing stock folded in."""
    t = StoreTables(spark, root)
    return LG.roll_days(HI.build_daily(t.store_history), _days(t), t.product_master)


def deplete_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batch quantities after sales consume non-empty batches, first-expiring first."""
    t = StoreTables(spark, root)
    return LG.deplete_batches(t.stock_batches, _ledger(t)).select("batch_id", "product_name", "quantity")


def apply_sales_to_latest(spark: SparkSession, root: str) -> DataFrame:
    """Each product's latest history row with all accepted sales folded in."""
    t = StoreTables(spark, root)
    return LG.apply_sales_to_latest(A.features(spark, root), _ledger(t))


def stock_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Ledger stock after the feed against stock left in batches, with the drift."""
    t = StoreTables(spark, root)
    closing = LG.closing_stock(_days(t), t.product_master)
    depleted = LG.deplete_batches(t.stock_batches, _ledger(t))
    return LG.stock_reconciliation(closing, depleted)


def stock_reconciliation_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Ledger stock against batch stock at the end of each day, and the day on which drift starts."""
    t = StoreTables(spark, root)
    return LG.stock_reconciliation_by_day(_days(t), t.product_master, t.stock_batches)


def stockout_alerts_batch(spark: SparkSession, root: str) -> DataFrame:
    """Events that take a positive balance to zero, computed in batch."""
    return LG.stockout_alerts(_balances(StoreTables(spark, root)))


def heavy_hitter_products(spark: SparkSession, root: str) -> DataFrame:
    """Products whose accepted sales reach 1% of all units."""
    t = StoreTables(spark, root)
    return LG.heavy_hitters(t.pos_transactions, t.product_master, share=0.01)


def run_transactions(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Apply the whole point-of-sale feed and write the next table versions.

    Writes, under ``out``: the classified events (each txn_id once, with the
    first failing check), the signed ledger, the quarantine of rejected
    events, the floored balances, the daily history with the feed rolled in,
    the depleted batches, the per-product summary and the product table with
    closing stock.  The feed is deduplicated and validated once; every later
    output reads stored tables, so the ordered scan runs once and a lost
    executor only recomputes its own part.
    """
    t = StoreTables(spark, root)
    paths = {name: f"{out}/{name}" for name in
             ("events", "ledger", "rejected", "balances", "daily", "batches", "products", "summary")}
    LG.classify_events(t.pos_transactions, t.product_master).write.mode("overwrite").parquet(paths["events"])
    events = spark.read.parquet(paths["events"])
    ok = events.where(F.col("reason").isNull())
    ok.select("txn_id", "ts", "product_name", "transaction_type",
              LG.signed(F.col("quantity"), F.col("transaction_type")).alias("signed_quantity")
              ).write.mode("overwrite").parquet(paths["ledger"])
    events.where(F.col("reason").isNotNull()).select(
        "txn_id", "product_name", "quantity", "transaction_type", "reason"
    ).write.mode("overwrite").parquet(paths["rejected"])
    ledger = spark.read.parquet(paths["ledger"])
    LG.floored_balances(ledger, t.product_master).write.mode("overwrite").parquet(paths["balances"])
    balances = spark.read.parquet(paths["balances"])
    LG.roll_daily(HI.build_daily(t.store_history), balances, t.product_master).write.mode("overwrite").parquet(paths["daily"])
    LG.deplete_batches(t.stock_batches, ledger).write.mode("overwrite").parquet(paths["batches"])
    LG.apply_transactions(balances, t.product_master).write.mode("overwrite").parquet(paths["summary"])
    LG.next_products(t.product_master, spark.read.parquet(paths["summary"])).write.mode("overwrite").parquet(paths["products"])
    return paths


def apply_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Apply the feed (writing every changed table) and return the per-product summary."""
    paths = run_transactions(spark, root, new_work_dir(spark, "apply_transactions"))
    return spark.read.parquet(paths["summary"])


def ledger_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the signed ledger rows (each txn_id once), and return them."""
    return written(ledger_entries(spark, root), "ledger")


def transaction_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantine of rejected point-of-sale events, and return it."""
    return written(rejected_transactions(spark, root), "rejected_transactions")


def rolled_daily_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily history with the feed rolled in, and return it."""
    return written(roll_daily(spark, root), "daily")


def depleted_batch_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the batch table after sales deplete it, and return it."""
    return written(deplete_batches(spark, root), "batches")


def run_store_refresh(spark: SparkSession, root: str, out: str, as_of: dt.date = dt.date(2025, 8, 1)) -> dict[str, str]:
    """Apply uploads and the point-of-sale feed in one order of time, and write the next table versions under ``out``.

    Writes the ledger (sales, restocks and upload adjustments), the quarantines of events and of uploaded files and
    lines, the product, batch and daily tables, and ``summary``, which reassesses every product as of ``as_of``.
    """
    t = StoreTables(spark, root)
    names = ("lines", "events", "ledger", "rejected_events", "rejected_uploads", "pieces", "products", "batches", "daily", "summary")
    paths = {n: f"{out}/{n}" for n in names}

    def store(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(paths[name])
        return spark.read.parquet(paths[name])

    lines = store("lines", UP.clean_upload_lines(UP.normalize_upload_columns(t.upload_files, t.upload_lines)))
    accepted = UP.accepted_lines(lines)
    store("rejected_uploads", UP.upload_rejects(t.upload_files, lines))
    events = store("events", LG.classify_events(t.pos_transactions, RF.known_products(t.product_master, accepted)))
    store("rejected_events", events.filter("reason is not null").drop("ts"))
    ledger = events.filter("reason is null").withColumn("signed_quantity", LG.signed(F.col("quantity"), F.col("transaction_type")))
    pieces = store("pieces", RF.stock_pieces(RF.steps(ledger, accepted), t.product_master))
    entry = ["source_id", "product_name", "transaction_type", "quantity"]
    store("ledger", ledger.select(F.col("txn_id").alias("source_id"), "product_name", "transaction_type", F.col("signed_quantity").alias("quantity")).unionByName(
        RF.adjustments(pieces).withColumnRenamed("upload_id", "source_id")).select(*entry))
    products = store("products", RF.next_products(t.product_master, accepted, pieces))
    batches = store("batches", RF.next_batches(t.stock_batches, accepted, pieces))
    daily = store("daily", RF.next_daily(HI.build_daily(t.store_history), accepted, pieces))
    history = HI.analysis_view(daily, products, batches)
    risk = D.inventory_risk(D.with_decisions(FT.product_features(history), as_of)).select(
        F.col("product").alias("product_name"), "days_of_stock", "expiry_risk", "risk_level")
    held = batches.groupBy("product_name").agg(F.sum("quantity").alias("batch_quantity"))
    store("summary", products.join(held, "product_name", "left").join(risk, "product_name", "left").select(
        "product_name", "category", "price", "current_inventory", F.coalesce("batch_quantity", F.lit(0)).alias("batch_quantity"), "units_sold",
        "days_of_stock", "expiry_risk", "risk_level"))
    return paths


def store_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Bring the store up to date with uploads and sales together, and return every product with its new risk."""
    return spark.read.parquet(run_store_refresh(spark, root, new_work_dir(spark, "store_refresh"))["summary"])
