"""Product names that match no product, and the products they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def loose_name(name: Column) -> Column:
    """The name in lower case, with single spaces for white space of any kind and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def unknown_product_matches(rejected: DataFrame, accepted_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each unknown name with the only product whose loose name equals its own, if there is just one.

    ``rejected`` holds rejected sales events and ``accepted_lines`` the upload lines that were
    applied.  Both are counted per name first, so a name in very many rows is joined once.
    """
    zero = F.lit(0).cast("long")
    events = rejected.filter("reason = 'unknown_product'").groupBy("product_name").agg(
        F.count("*").alias("events"), F.sum(F.when(F.col("transaction_type") == "SALE", F.col("quantity")).otherwise(zero)).alias("lost_units"),
        zero.alias("upload_lines"))
    lines = accepted_lines.groupBy(F.col("product").alias("product_name")).agg(
        zero.alias("events"), zero.alias("lost_units"), F.count("*").alias("upload_lines")).join(
        products.select("product_name"), "product_name", "left_anti")
    names = events.unionByName(lines).groupBy("product_name").agg(*[F.sum(c).alias(c) for c in ("events", "lost_units", "upload_lines")])
    known = products.groupBy(loose_name(F.col("product_name")).alias("key")).agg(
        F.count("*").alias("candidates"), F.min("product_name").alias("only"))
    return names.withColumn("key", loose_name(F.col("product_name"))).join(known, "key", "left").select(
        "product_name", F.when(F.col("candidates") == 1, F.col("only")).alias("suggested_product"),
        F.coalesce("candidates", zero).alias("candidates"), "events", "lost_units", "upload_lines")
