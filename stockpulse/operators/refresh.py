"""Uploads and point-of-sale events applied together, in one order of time.

A step of a product's stock either adds to the balance, which stops at zero, or resets it
to an uploaded figure.  Steps are cut into chunks of about equal size, wherever their times lie,
and chunks into pieces that begin with at most one reset and stay within a day.  Only one row for
each piece, its total and its lowest running sum, is then carried forward per product, so a product
with a third of all events, even within one hour, is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.numeric import utc_date
from stockpulse.operators import ledger as LG
from stockpulse.operators import uploads as UP
from stockpulse.session import written

ORDER = ["at", "kind", "id"]


def known_products(products: DataFrame, accepted: DataFrame) -> DataFrame:
    """Every product with the time from which it can be sold; those of the product table always could."""
    added = accepted.groupBy(F.col("product").alias("product_name")).agg(F.min("uploaded_at").alias("added"))
    table = products.select("product_name", F.lit(True).alias("listed"))
    return added.join(table, "product_name", "full_outer").select("product_name", F.expr("if(listed, null, added)").alias("known_from"))


def steps(ledger: DataFrame, accepted: DataFrame) -> DataFrame:
    """Ledger rows as additions and the last line of each file per product as resets, files first at equal times."""
    last = accepted.groupBy("uploaded_at", "upload_id", F.col("product").alias("product_name")).agg(
        F.max_by(F.struct("inventory", "price"), "line_no").alias("line"))
    resets = last.select("product_name", F.col("uploaded_at").alias("at"), F.lit(0).alias("kind"), F.col("upload_id").alias("id"),
                         F.lit(None).cast("long").alias("added"), F.col("line.inventory").alias("reset"), F.col("line.price").alias("price"))
    return resets.unionByName(ledger.select(
        "product_name", F.col("ts").alias("at"), F.lit(1).alias("kind"), F.col("txn_id").alias("id"), F.col("signed_quantity").alias("added"),
        F.lit(None).cast("long").alias("reset"), F.lit(None).cast("double").alias("price")))


def stock_pieces(moves: DataFrame, products: DataFrame) -> DataFrame:
    """One row per piece of a product's steps: stock at its ``start`` and ``end``, units ``sold``, and the upload that it follows.

    ``place`` orders a product's pieces.  ``reset`` and ``before`` are the uploaded stock and the stock just before, for a piece
    that begins with an upload; ``before`` is null for a product that the upload adds.  ``upload_at``, ``upload_id`` and
    ``price`` are those of the last upload so far, or null and the price of the product table.
    """
    # A number of partitions that is given keeps small ones from being merged, and so the chunks of a busy product apart.
    partitions = int(moves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = written(moves.repartitionByRange(partitions, "product_name", *ORDER).withColumn("chunk", F.spark_partition_id()), "stock_steps")
    so_far = Window.partitionBy("product_name", "chunk").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    key = ["product_name", "chunk", "part", "day"]
    cut = chunks.withColumns({"part": F.count("reset").over(so_far), "day": utc_date(F.col("at"))})
    cut = cut.withColumn("running", F.sum("added").over(Window.partitionBy(*key).orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)))
    upload = F.expr("if(kind = 0, struct(at, id, price), null)")
    pieces = cut.groupBy(*key).agg(
        F.sum("added").alias("total"), F.min("running").alias("lowest"), F.sum(F.expr("greatest(-added, 0L)")).alias("sold"),
        F.max("reset").alias("reset"), F.max(upload).alias("upload")).withColumn("place", F.struct("chunk", "part", "day"))

    of_product = Window.partitionBy("product_name").orderBy("place")
    pieces = pieces.withColumn("segment", F.count("reset").over(of_product.rowsBetween(Window.unboundedPreceding, 0))).join(
        products.select("product_name", F.col("price").alias("listed_price"), F.expr("coalesce(current_inventory, 0L)").alias("opening")), "product_name", "left")
    # Within a segment the start is the uploaded stock, or the opening stock before any upload.
    segment = Window.partitionBy("product_name", "segment")
    earlier = segment.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        pieces.withColumn("base", F.coalesce(F.max("reset").over(segment), F.expr("if(segment = 0, opening, null)"), F.lit(0)) + F.coalesce(F.sum("total").over(earlier), F.lit(0)))
        .withColumn("low", F.min(F.expr("base + lowest")).over(earlier))
        .withColumn("start", F.expr("base - least(0L, low)"))
        .withColumn("end", F.expr("start + coalesce(total, 0L) - least(0L, start + lowest)"))
        .withColumn("upload", F.max("upload").over(segment))
    )
    return carried.select(
        "product_name", "place", "day", "start", "end", "total", "sold", "reset",
        F.when(F.col("reset").isNotNull(), F.coalesce(F.lag("end").over(of_product), "opening")).alias("before"),
        F.col("upload.at").alias("upload_at"), F.col("upload.id").alias("upload_id"),
        F.expr("if(upload is null, listed_price, upload.price)").alias("price"))


def adjustments(pieces: DataFrame) -> DataFrame:
    """Ledger rows for uploaded stock that differs from the stock just before that upload."""
    return pieces.filter("reset is not null and before is not null and reset <> before").select(
        "upload_id", "product_name", F.lit("CSV_ADJUSTMENT").alias("transaction_type"), F.expr("reset - before").alias("quantity"))


def next_products(products: DataFrame, accepted: DataFrame, pieces: DataFrame) -> DataFrame:
    """The product table after all steps, with the units sold of each product."""
    moved = pieces.groupBy("product_name").agg(F.max_by("end", "place").alias("stock"), F.sum("sold").alias("sold"))
    return UP.upsert_products(products, accepted).join(moved, "product_name", "left").select(
        "product_name", "category", "price", F.coalesce("stock", "current_inventory", F.lit(0)).alias("current_inventory"),
        F.coalesce("sold", F.lit(0)).alias("units_sold"))


def next_batches(batches: DataFrame, accepted: DataFrame, pieces: DataFrame) -> DataFrame:
    """The batches after all steps: a product's last upload leaves one, and later sales deplete what there is."""
    last = F.max(F.struct("upload_at", "upload_id")).over(Window.partitionBy("product_name"))
    since = pieces.withColumn("last", last).filter("last.upload_at is null or (upload_at = last.upload_at and upload_id = last.upload_id)")
    return LG.deplete(UP.replaced_batches(batches, accepted), since.groupBy("product_name").agg(F.sum("sold").alias("sold")))


def next_daily(daily: DataFrame, accepted: DataFrame, pieces: DataFrame) -> DataFrame:
    """The daily history after all steps: an uploaded row replaces what was there, and later sales of that day add to it."""
    dated = accepted.filter("has_date_sales and sale_date is not null").groupBy(F.col("product").alias("product_name"), F.col("sale_date").alias("day")).agg(
        F.max(F.struct("uploaded_at", "upload_id")).alias("written_by"))
    moved = pieces.filter("total is not null").join(dated, ["product_name", "day"], "left").filter(
        "written_by is null or struct(upload_at, upload_id) >= struct(written_by.uploaded_at, written_by.upload_id)")
    days = moved.groupBy("product_name", "day").agg(
        F.sum("sold").alias("sold"), F.max_by("end", "place").alias("closing"), F.min_by("price", "place").alias("new_price"))
    return LG.fold_days(UP.upsert_daily(daily, accepted), days)
