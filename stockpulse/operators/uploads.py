"""Stock CSV uploads: header mapping, cell cleaning and applying files in order.

An upload is a file row (its raw header cells) plus its data lines (raw cells
aligned with the headers).  Headers are mapped to canonical columns per file
(a handful of rows per file), and the mapping is joined to the lines, so each
line is typed with plain column expressions.  Applying many files "one after
another" is expressed with order keys (uploaded_at, upload_id, line_no) and
arg-max aggregates, never with a driver loop over files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.numeric import utc_date
from stockpulse.functions.text import parse_day, parse_number, strip, truncate_to_long

# Header aliases, lower-cased and trimmed, by canonical column.
HEADER_ALIASES = {
    "product": ["product", "item", "name", "product name", "product_name"],
    "inventory": ["inventory", "qty", "stock", "current inventory", "inventory_level"],
    "price": ["price", "cost", "unit price", "selling price"],
    "category": ["category", "cat"],
    "expiry_date": ["expiry_date", "expiration", "expiry"],
    "sales": ["sales", "units_sold", "sold"],
    "sale_date": ["date"],
}
CANONICAL = ["product", "price", "inventory", "category", "expiry_date", "sale_date", "sales"]
REQUIRED = ["product", "price", "inventory"]


def _alias_map() -> Column:
    pairs = []
    for canon, aliases in HEADER_ALIASES.items():
        for a in aliases:
            pairs += [F.lit(a), F.lit(canon)]
    return F.create_map(*pairs)


def header_positions(files: DataFrame) -> DataFrame:
    """Per file: the 0-based position of each canonical column (leftmost alias wins)."""
    cells = files.select("upload_id", F.posexplode("headers").alias("pos", "header"))
    mapped = cells.select("upload_id", "pos", _alias_map()[F.lower(strip(F.col("header")))].alias("canon"))
    aggs = [F.min(F.when(F.col("canon") == c, F.col("pos"))).alias(f"pos_{c}") for c in CANONICAL]
    positions = mapped.groupBy("upload_id").agg(*aggs)
    return files.select("upload_id", "uploaded_at").join(positions, "upload_id", "left")


def normalize_upload_columns(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Raw cells of every line under canonical column names, repeats kept."""
    return named_cells(header_positions(files), lines)


def named_cells(positions: DataFrame, lines: DataFrame) -> DataFrame:
    """``normalize_upload_columns`` for files whose header positions are at hand."""
    j = lines.join(positions, "upload_id")

    def cell(c: str) -> Column:
        p = F.col(f"pos_{c}")
        return F.when(p.isNotNull() & (F.size("cells") > p), F.get(F.col("cells"), p))

    file_ok = F.col("pos_product").isNotNull() & F.col("pos_price").isNotNull() & F.col("pos_inventory").isNotNull()
    return j.select(
        "upload_id",
        "line_no",
        *[cell(c).alias(c) for c in ["product", "price", "inventory", "category", "expiry_date", "sale_date", "sales"]],
        file_ok.alias("file_ok"),
        "uploaded_at",
        F.col("pos_category").isNotNull().alias("has_category"),
        (F.col("pos_sale_date").isNotNull() & F.col("pos_sales").isNotNull()).alias("has_date_sales"),
        F.col("pos_sales").isNotNull().alias("has_sales"),
    )


NORMALIZED_COLUMNS = ["upload_id", "line_no", "product", "price", "inventory", "category", "expiry_date",
                      "sale_date", "sales", "file_ok"]


def clean_upload_lines(normalized: DataFrame) -> DataFrame:
    """Typed lines of files that have the required columns, one per (upload, line)."""
    return typed_lines(normalized.where(F.col("file_ok")).dropDuplicates(["upload_id", "line_no"]))


def typed_lines(ok: DataFrame) -> DataFrame:
    """Lines under canonical column names with their cells typed.

    Bad numbers read 0, stock and sales are truncated, dates parse from the
    text before the first space, a file without a category column defaults
    to 'General' and a blank category cell is NULL.
    """
    c = F.col
    category = (
        F.when(~c("has_category"), F.lit("General"))
        .when(c("category").isNull() | (strip(c("category")) == ""), F.lit(None).cast("string"))
        .otherwise(c("category"))
    )
    reject = F.when(c("product").isNull() | (strip(c("product")) == ""), F.lit("missing_product"))
    return ok.select(
        "upload_id",
        "line_no",
        "product",
        parse_number(c("price")).alias("price"),
        truncate_to_long(parse_number(c("inventory"))).alias("inventory"),
        category.alias("category"),
        parse_day(c("expiry_date")).alias("expiry_date"),
        parse_day(c("sale_date")).alias("sale_date"),
        F.when(c("has_sales"), truncate_to_long(parse_number(c("sales")))).alias("sales"),
        reject.alias("reject_reason"),
        "uploaded_at",
        "has_date_sales",
    )


CLEAN_COLUMNS = ["upload_id", "line_no", "product", "price", "inventory", "category", "expiry_date",
                 "sale_date", "sales", "reject_reason"]


def files_lacking_columns(files: DataFrame) -> DataFrame:
    """``upload_id`` of each file that lacks a required column, and the names of those ``missing``."""
    missing = F.filter(
        F.array(*[F.when(F.col(f"pos_{r}").isNull(), F.lit(r)) for r in REQUIRED]), lambda x: x.isNotNull()
    )
    return header_positions(files).select("upload_id", missing.alias("missing")).where(F.size("missing") > 0)


def upload_rejects(files: DataFrame, clean: DataFrame) -> DataFrame:
    """Files missing a required column, and lines without a product."""
    bad_files = files_lacking_columns(files).select(
        "upload_id", F.lit(None).cast("long").alias("line_no"), F.lit("missing_column").alias("reason"), "missing")
    bad_lines = clean.where(F.col("reject_reason") == "missing_product").select(
        "upload_id", "line_no", F.lit("missing_product").alias("reason"),
        F.array().cast("array<string>").alias("missing"),
    )
    return bad_files.unionByName(bad_lines)


def accepted_lines(clean: DataFrame) -> DataFrame:
    """Lines that can be applied, with their order key (file order, then line)."""
    return clean.where(F.col("reject_reason").isNull()).withColumn(
        "order_key", F.struct("uploaded_at", "upload_id", "line_no")
    )


def upsert_products(products: DataFrame, accepted: DataFrame) -> DataFrame:
    """Next product table: the last accepted line per product overwrites or inserts."""
    last = accepted.groupBy(F.col("product").alias("product_name")).agg(
        F.max_by(F.struct("category", "price", "inventory"), F.col("order_key")).alias("u")
    )
    j = products.select("product_name", "category", "price", "current_inventory").join(last, "product_name", "full_outer")
    up = F.col("u").isNotNull()
    return j.select(
        "product_name",
        F.when(up, F.col("u.category")).otherwise(F.col("category")).alias("category"),
        F.when(up, F.col("u.price")).otherwise(F.col("price")).alias("price"),
        F.when(up, F.col("u.inventory")).otherwise(F.col("current_inventory")).alias("current_inventory"),
    )


def file_uploads(accepted: DataFrame) -> DataFrame:
    """Per (file, product): the accepted line with the highest line number."""
    return accepted.groupBy("upload_id", "uploaded_at", F.col("product").alias("product_name")).agg(
        F.max_by("inventory", "line_no").alias("inventory")
    )


def stock_adjustments(products: DataFrame, accepted: DataFrame) -> DataFrame:
    """Ledger rows where an upload's stock differs from the stock just before it.

    The stock before a file is the product's row in the latest earlier file
    naming it, else the product table's stock; new products get no row.
    """
    per_file = file_uploads(accepted)
    w = Window.partitionBy("product_name").orderBy("uploaded_at", "upload_id")
    master = products.select("product_name", F.coalesce(F.col("current_inventory"), F.lit(0).cast("long")).alias("master_inv"))
    j = per_file.withColumn("prev_upload", F.lag("inventory").over(w)).join(master, "product_name", "left")
    prev = F.coalesce(F.col("prev_upload"), F.col("master_inv"))
    return j.where(prev.isNotNull() & (F.col("inventory") != prev)).select(
        "upload_id", "product_name", F.lit("CSV_ADJUSTMENT").alias("transaction_type"),
        (F.col("inventory") - prev).alias("quantity"),
    )


def replace_batches(batches: DataFrame, accepted: DataFrame) -> DataFrame:
    """Batches of uploaded products become one batch from their last accepted line."""
    return replaced_batches(batches, accepted).drop("batch_id")


def replaced_batches(batches: DataFrame, accepted: DataFrame) -> DataFrame:
    """``replace_batches`` with the ``batch_id`` of each batch that stays; new ones have none yet."""
    last = accepted.groupBy(F.col("product").alias("product_name")).agg(
        F.max_by(F.struct("inventory", "expiry_date", "uploaded_at"), F.col("order_key")).alias("u")
    )
    kept = batches.join(last.select("product_name"), "product_name", "left_anti").select(
        "batch_id", "product_name", "quantity", "expiry_date", "entry_date"
    )
    new = last.select(
        F.lit(None).cast("long").alias("batch_id"),
        "product_name",
        F.col("u.inventory").alias("quantity"),
        F.col("u.expiry_date").alias("expiry_date"),
        utc_date(F.col("u.uploaded_at")).alias("entry_date"),
    )
    return kept.unionByName(new)


def upsert_daily(daily: DataFrame, accepted: DataFrame) -> DataFrame:
    """Daily rows replaced by uploads that carry dates and sales; the last line wins.

    An accepted line's product is always in the product table once its file
    is applied (the line itself inserts it), so every dated accepted line of
    such a file counts.
    """
    dated = accepted.where(F.col("has_date_sales") & F.col("sale_date").isNotNull())
    last = dated.groupBy(F.col("product").alias("product_name"), "sale_date").agg(
        F.max_by(F.struct("sales", "inventory", "price"), F.col("order_key")).alias("u")
    )
    kept = daily.join(last.select("product_name", "sale_date"), ["product_name", "sale_date"], "left_anti")
    new = last.select(
        "product_name", "sale_date", F.col("u.sales").alias("sales"), F.col("u.inventory").alias("inventory"),
        F.col("u.price").alias("price"),
    )
    return kept.select("product_name", "sale_date", "sales", "inventory", "price").unionByName(new)


def upload_report(files: DataFrame, clean: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Per file: applied or rejected, products updated, adjustments, rejected lines."""
    pos = header_positions(files)
    ok = pos.select(
        "upload_id",
        (F.col("pos_product").isNotNull() & F.col("pos_price").isNotNull() & F.col("pos_inventory").isNotNull()).alias("ok"),
    )
    per_file = clean.groupBy("upload_id").agg(
        F.count_distinct(F.when(F.col("reject_reason").isNull(), F.col("product"))).alias("products_updated"),
        F.count_distinct(F.when(F.col("reject_reason") == "missing_product", F.col("line_no"))).alias("rejected_lines"),
    )
    adj = adjustments.groupBy("upload_id").agg(F.count(F.lit(1)).alias("adjustments"))
    zero = F.lit(0).cast("long")
    return ok.join(per_file, "upload_id", "left").join(adj, "upload_id", "left").select(
        "upload_id",
        F.when(F.col("ok"), F.lit("applied")).otherwise(F.lit("rejected")).alias("status"),
        F.coalesce(F.col("products_updated"), zero).alias("products_updated"),
        F.coalesce(F.col("adjustments"), zero).alias("adjustments"),
        F.coalesce(F.col("rejected_lines"), zero).alias("rejected_lines"),
    )
