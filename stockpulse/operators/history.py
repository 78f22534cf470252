"""Seed import and the analysis history.

The seed file is a table of daily rows in file order (``row_seq``).  From it we
derive the product table, one opening batch per product and the deduplicated
daily history.  The analysis history ``H`` joins daily rows to the product
table and to each product's earliest batch expiry; every per-product analytic
reads ``H``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.ranking import global_positions

SEED_LOAD_DATE = dt.date(2025, 7, 1)


def _seed_rows(store_history: DataFrame) -> DataFrame:
    """Seed rows that name a product and a date; names are exact keys."""
    return store_history.where(F.col("product_name").isNotNull() & F.col("sale_date").isNotNull())


def build_daily(store_history: DataFrame) -> DataFrame:
    """One row per (product_name, sale_date); the first row in file order wins.

    Nothing is summed.  Null units and stock read 0, a null price 0.0.  Rows
    are hash-partitioned by product before deduplication, so the same
    partitioning serves the product-table join and every per-product window
    and aggregate downstream: one shuffle of the seed rows in all.  A product
    holds at most one row per day, so no product key is hot here.
    """
    first = F.min_by(F.struct("units_sold", "inventory_level", "price"), F.col("row_seq"))
    return (
        _seed_rows(store_history)
        .repartition("product_name")
        .groupBy("product_name", "sale_date")
        .agg(first.alias("r"))
        .select(
            "product_name",
            "sale_date",
            F.coalesce(F.col("r.units_sold"), F.lit(0).cast("long")).alias("sales"),
            F.coalesce(F.col("r.inventory_level"), F.lit(0).cast("long")).alias("inventory"),
            F.coalesce(F.col("r.price"), F.lit(0.0)).alias("price"),
        )
    )


def shelf_lives(categories: DataFrame, rules: DataFrame) -> DataFrame:
    """``cat_key`` and ``shelf_life_days`` of distinct upper-cased categories, by the first rule whose text they contain."""
    policy = rules.select("priority", "category_contains", "shelf_life_days")
    return (
        categories.join(F.broadcast(policy), F.col("cat_key").contains(F.col("category_contains")))
        .groupBy("cat_key")
        .agg(F.min_by("shelf_life_days", "priority").alias("shelf_life_days"))
    )


def category_key(category: str) -> Column:
    return F.upper(F.coalesce(F.col(category), F.lit("")))


def assign_expiry(store_history: DataFrame, rules: DataFrame) -> DataFrame:
    """Expiry date per seed row from the first matching shelf-life rule.

    A rule matches when the upper-cased category contains its text; an empty
    text matches everything and a null category is empty text.  The lowest
    priority wins.  Rules are matched per distinct category (few), then the
    choice is joined back to the rows by category, so the row table is never
    paired with the rule table.
    """
    rows = store_history.where(F.col("sale_date").isNotNull()).select(
        "row_seq", "sale_date", category_key("category").alias("cat_key")
    )
    chosen = shelf_lives(rows.select("cat_key").distinct(), rules)
    return rows.join(chosen, "cat_key", "left").select(
        "row_seq",
        F.date_add(F.col("sale_date"), F.col("shelf_life_days")).alias("expiry_date"),
    )


def seed_products(store_history: DataFrame) -> DataFrame:
    """Product table from the seed: first category, last price and stock."""
    rows = _seed_rows(store_history)
    return (
        rows.groupBy("product_name")
        .agg(
            F.min_by("category", "row_seq").alias("category"),
            F.max_by(F.struct("price", "inventory_level"), F.col("row_seq")).alias("last"),
        )
        .select(
            "product_name",
            "category",
            F.coalesce(F.col("last.price"), F.lit(0.0)).alias("price"),
            F.coalesce(F.col("last.inventory_level"), F.lit(0).cast("long")).alias("current_inventory"),
        )
    )


def opening_batches(store_history: DataFrame, rules: DataFrame, load_date: dt.date = SEED_LOAD_DATE) -> DataFrame:
    """One opening batch per seeded product: its last row's stock and expiry."""
    rows = _seed_rows(store_history)
    last = rows.groupBy("product_name").agg(
        F.max_by(F.struct("row_seq", "inventory_level"), F.col("row_seq")).alias("last")
    )
    expiry = assign_expiry(store_history, rules)
    return (
        last.join(expiry, F.col("last.row_seq") == expiry["row_seq"], "left")
        .select(
            "product_name",
            F.coalesce(F.col("last.inventory_level"), F.lit(0).cast("long")).alias("quantity"),
            "expiry_date",
            F.lit(load_date).alias("entry_date"),
        )
    )


def earliest_expiry(batches: DataFrame) -> DataFrame:
    """Earliest expiry per product over all its batches, empty ones included."""
    return batches.groupBy("product_name").agg(F.min("expiry_date").alias("expiry_date"))


def analysis_view(daily: DataFrame, products: DataFrame, batches: DataFrame) -> DataFrame:
    """The analysis history H: one row per (product, date).

    Daily rows of products missing from the product table are dropped; the
    category comes from the product table.  ``sales_velocity`` divides by 1
    when stock is 0.
    """
    master = products.select("product_name", "category")
    return (
        daily.join(master, "product_name")
        .join(earliest_expiry(batches), "product_name", "left")
        .select(
            F.col("product_name").alias("product"),
            "category",
            F.col("sale_date").alias("date"),
            "sales",
            "inventory",
            "price",
            "expiry_date",
            (F.col("sales") / F.when(F.col("inventory") == 0, F.lit(1)).otherwise(F.col("inventory")))
            .cast("double")
            .alias("sales_velocity"),
        )
    )


def product_history(history: DataFrame, names: list[str]) -> DataFrame:
    """Rows of the named products, ignoring case of the names asked for."""
    wanted = [n.lower() for n in names]
    return history.where(F.lower(F.col("product")).isin(wanted)).select(
        "product", "date", "sales", "inventory", "price", "expiry_date"
    )


def product_catalog(history: DataFrame) -> DataFrame:
    """Distinct product names numbered in code-point order.

    Spark compares strings by their UTF-8 bytes, which is code-point order, so
    upper-case letters come first.  The numbering is range-partitioned.
    """
    names = history.select("product").distinct()
    return global_positions(names, "product", "position").withColumn("position", F.col("position").cast("int"))


def stock_ratios(history: DataFrame) -> DataFrame:
    """Per row: sales velocity and days of stock against the trailing 7-row mean."""
    w = Window.partitionBy("product").orderBy("date").rowsBetween(-6, 0)
    mean7 = F.avg("sales").over(w)
    return history.select(
        "product",
        "date",
        "sales_velocity",
        (F.col("inventory") / F.when(mean7 == 0, F.lit(1.0)).otherwise(mean7)).alias("days_of_stock"),
    )


def moving_average(history: DataFrame, n: int = 7) -> DataFrame:
    """Trailing mean of sales over the last ``n`` rows, in date order."""
    w = Window.partitionBy("product").orderBy("date").rowsBetween(-(n - 1), 0)
    return history.select("product", "date", F.avg("sales").over(w).alias(f"ma{n}"))


__all__ = [
    "build_daily",
    "assign_expiry",
    "seed_products",
    "opening_batches",
    "earliest_expiry",
    "analysis_view",
    "product_history",
    "product_catalog",
    "stock_ratios",
    "moving_average",
]
