"""Upload jobs over a store folder: map, clean, quarantine and apply stock CSVs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.operators import history as HI
from stockpulse.operators import ledger as LG
from stockpulse.operators import names as NM
from stockpulse.operators import uploads as UP
from stockpulse.session import new_work_dir, written
from stockpulse.sources.csv import import_csv_folder
from stockpulse.sources.tables import StoreTables


def _clean(t: StoreTables) -> DataFrame:
    """Typed, deduplicated lines of the uploaded files."""
    return UP.clean_upload_lines(UP.normalize_upload_columns(t.upload_files, t.upload_lines))


def _accepted(t: StoreTables) -> DataFrame:
    """Uploaded lines that can be applied, with their order key."""
    return UP.accepted_lines(_clean(t))


def normalize_upload_columns(spark: SparkSession, root: str) -> DataFrame:
    """Raw cells of every uploaded line under canonical column names."""
    t = StoreTables(spark, root)
    return UP.normalize_upload_columns(t.upload_files, t.upload_lines).select(*UP.NORMALIZED_COLUMNS)


def clean_upload_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed and coerced upload lines with a rejection reason where a product is missing."""
    return _clean(StoreTables(spark, root)).select(*UP.CLEAN_COLUMNS)


def upload_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Files missing a required column and lines without a product."""
    t = StoreTables(spark, root)
    return UP.upload_rejects(t.upload_files, _clean(t))


def upsert_products(spark: SparkSession, root: str) -> DataFrame:
    """The product table after all uploads."""
    t = StoreTables(spark, root)
    return UP.upsert_products(t.product_master, _accepted(t))


def stock_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows for uploaded stock that differs from the stock before that upload."""
    t = StoreTables(spark, root)
    return UP.stock_adjustments(t.product_master, _accepted(t))


def replace_batches(spark: SparkSession, root: str) -> DataFrame:
    """The batch table after all uploads."""
    t = StoreTables(spark, root)
    return UP.replace_batches(t.stock_batches, _accepted(t))


def upsert_daily(spark: SparkSession, root: str) -> DataFrame:
    """The daily history after uploads that carry dates and sales."""
    t = StoreTables(spark, root)
    return UP.upsert_daily(HI.build_daily(t.store_history), _accepted(t))


def run_upload_merge(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Apply every upload in order and write the next table versions under ``out``.

    Writes the quarantine, the stock adjustment ledger rows, the product
    table, the batches, the daily history and the per-file report.  Cleaned
    lines are written once and read back by every output.  The result is a
    pure function of the inputs, so applying the same files again writes the
    same tables.
    """
    t = StoreTables(spark, root)
    paths = {n: f"{out}/{n}" for n in ("clean", "rejects", "adjustments", "products", "batches", "daily", "report")}
    _clean(t).write.mode("overwrite").parquet(paths["clean"])
    clean = spark.read.parquet(paths["clean"])
    accepted = UP.accepted_lines(clean)
    UP.upload_rejects(t.upload_files, clean).write.mode("overwrite").parquet(paths["rejects"])
    UP.stock_adjustments(t.product_master, accepted).write.mode("overwrite").parquet(paths["adjustments"])
    UP.upsert_products(t.product_master, accepted).write.mode("overwrite").parquet(paths["products"])
    UP.replace_batches(t.stock_batches, accepted).write.mode("overwrite").parquet(paths["batches"])
    UP.upsert_daily(HI.build_daily(t.store_history), accepted).write.mode("overwrite").parquet(paths["daily"])
    adjustments = spark.read.parquet(paths["adjustments"])
    UP.upload_report(t.upload_files, clean, adjustments).write.mode("overwrite").parquet(paths["report"])
    return paths


def upload_merge(spark: SparkSession, root: str) -> DataFrame:
    """Apply all uploads (writing every changed table) and return the per-file report."""
    paths = run_upload_merge(spark, root, new_work_dir(spark, "upload_merge"))
    return spark.read.parquet(paths["report"])


def run_seed_import(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Load the seed history: write the product table, opening batches and daily history."""
    t = StoreTables(spark, root)
    paths = {n: f"{out}/{n}" for n in ("products", "batches", "daily")}
    HI.seed_products(t.store_history).write.mode("overwrite").parquet(paths["products"])
    HI.opening_batches(t.store_history, t.shelf_life_rules).write.mode("overwrite").parquet(paths["batches"])
    HI.build_daily(t.store_history).write.mode("overwrite").parquet(paths["daily"])
    return paths


def seed_import(spark: SparkSession, root: str) -> DataFrame:
    """Run the seed import and return the product table it wrote."""
    paths = run_seed_import(spark, root, new_work_dir(spark, "seed_import"))
    return spark.read.parquet(paths["products"])


def upload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantine of rejected files and lines, and return it."""
    return written(upload_rejects(spark, root), "upload_rejects")


def next_product_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the product table after all uploads, and return it."""
    return written(upsert_products(spark, root), "products")


def adjustment_ledger_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write the stock adjustment rows appended to the ledger, and return them."""
    return written(stock_adjustments(spark, root), "ledger_adjustments")


def next_batch_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the batch table after all uploads, and return it."""
    return written(replace_batches(spark, root), "batches")


def next_daily_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily history after uploads, and return it."""
    return written(upsert_daily(spark, root), "daily")


def unknown_product_matches(spark: SparkSession, root: str) -> DataFrame:
    """Product names that sales or uploads got wrong, with the product meant and what they cost."""
    t = StoreTables(spark, root)
    return NM.unknown_product_matches(LG.rejected_transactions(t.pos_transactions, t.product_master), _accepted(t), t.product_master)


def import_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load every CSV file in ``folder`` as typed rows that keep their file and position.

    Files that lack a required column are written to a table of their own, with the names of the missing columns.
    """
    rows, rejected = import_csv_folder(spark, folder)
    rejected.write.parquet(new_work_dir(spark, "rejected_csv_files"))
    return rows
