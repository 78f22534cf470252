"""Parquet readers for the store tables.

A store folder holds one Parquet file (or folder) per table.  Readers select
only the columns the analytics use, so Parquet column pruning applies at the
scan and filters written later are pushed down by Catalyst.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Columns read from each table.
TABLE_COLUMNS = {
    "store_history": ["row_seq", "sale_date", "product_name", "category", "units_sold",
                      "inventory_level", "price"],
    "product_master": ["product_name", "category", "price", "current_inventory"],
    "stock_batches": ["batch_id", "product_name", "quantity", "expiry_date", "entry_date"],
    "pos_transactions": ["txn_id", "ts", "product_name", "quantity", "transaction_type"],
    "upload_files": ["upload_id", "uploaded_at", "file_name", "headers"],
    "upload_lines": ["upload_id", "line_no", "cells"],
    "shelf_life_rules": ["priority", "category_contains", "shelf_life_days"],
    "competitor_quotes": ["product_name", "competitor", "quote_date", "price"],
    "basket_lines": ["basket_id", "line_no", "product_name", "quantity"],
    "what_if_scenarios": ["scenario_id", "kind", "product_name", "segment", "new_price",
                          "price_change_pct", "discount_pct", "duration_days", "target_days",
                          "target_units", "competitor_drop_pct", "ad_spend", "lift_pct"],
    "shopper_questions": ["question_id", "asked_at", "text"],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one store table from ``root`` with its analytic columns."""
    df = spark.read.parquet(table_path(root, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df


@dataclass(frozen=True)
class StoreTables:
    """Lazy access to the tables of one store folder."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_COLUMNS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
