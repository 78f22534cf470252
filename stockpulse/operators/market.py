"""Market analysis: competitor price position and basket affinity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.numeric import round_even
from stockpulse.session import written


def competitor_market(quotes: DataFrame) -> DataFrame:
    """Per product: mean of each competitor's latest non-null price, and the count.

    Copies of a quote are identical, so the latest price per competitor is a
    plain arg-max.  Prices are summed as decimals (fixed to 10 places), so the
    mean does not depend on the order rows are added.
    """
    latest = (
        quotes.where(F.col("price").isNotNull())
        .groupBy("product_name", "competitor")
        .agg(F.max_by("price", "quote_date").alias("price"))
    )
    return market_mean(latest, "product_name")


def market_mean(latest: DataFrame, *keys: str) -> DataFrame:
    """Number and mean of the competitors' prices in ``latest`` for each value of ``keys``."""
    return latest.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("competitor_count"),
        (F.sum(F.col("price").cast("decimal(38,10)")).cast("double") / F.count(F.lit(1))).alias("market"),
    )


def with_market(features: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add competitor count, market mean and price gap to per-product features.

    The competitor table has one row per product, so this join adds one
    small, product-partitioned side to the feature pipeline.
    """
    return join_market(features, competitor_market(quotes).withColumnRenamed("product_name", "product"), "product")


def join_market(features: DataFrame, market: DataFrame, *keys: str) -> DataFrame:
    """Add the columns of ``market`` and the price gap to it, in percent."""
    return features.join(market, list(keys), "left").withColumn(
        "price_gap", (F.col("current_price") - F.col("market")) / F.col("market") * 100
    )


def position_label(market: Column, gap: Column) -> Column:
    return (
        F.when(market.isNull(), F.lit(None).cast("string"))
        .when(gap > 10, F.lit("Premium / Overpriced"))
        .when(gap < -10, F.lit("Budget / Underpriced"))
        .otherwise(F.lit("Market Aligned"))
    )


def market_position(features: DataFrame, quotes: DataFrame) -> DataFrame:
    """Gap of each product's latest price to the competitor mean, and a label."""
    joined = with_market(features.select("product", "current_price"), quotes)
    return joined.select(
        "product",
        F.coalesce(F.col("competitor_count"), F.lit(0).cast("long")).alias("competitor_count"),
        round_even(F.col("market"), 2).alias("avg_market_price"),
        round_even(F.col("price_gap"), 1).alias("price_gap_pct"),
        position_label(F.col("market"), F.col("price_gap")).alias("market_position"),
    )


def basket_items(basket_lines: DataFrame) -> DataFrame:
    """Distinct (basket, product): a basket counts a product once."""
    return basket_lines.select("basket_id", "product_name").distinct()


def related_products(basket_lines: DataFrame, k: int = 2, min_count: int = 2, large: int = 1000) -> DataFrame:
    """For each product, its top ``k`` partners by shared baskets (at least ``min_count``).

    Pairs are formed once per basket in canonical order (a < b), counted with
    map-side partial aggregation, then mirrored so each product sees its
    partners.  Ranking keeps the top ``k`` per product with a window limit.

    A basket with more than ``large`` products forms no pairs, whose number would grow with the square of its
    size.  What two products share of such baskets is added to the pairs that other baskets form, and
    ``partners_by_signature`` finds the products that meet in large baskets only.
    """
    items = basket_items(basket_lines)
    big = written(items.groupBy("basket_id").count().filter(f"count > {large}").select("basket_id"), "large_baskets")
    if big.isEmpty():
        return _ranked(_mirrored(_pairs(items), min_count), k)
    shared = _pairs(items.join(big, "basket_id", "left_anti"))
    signatures = written(items.join(big, "basket_id").groupBy("product_name").agg(F.array_sort(F.collect_list("basket_id")).alias("signature")), "signatures")
    for side in "ab":
        shared = shared.join(signatures.select(F.col("product_name").alias(side), F.col("signature").alias(f"large_{side}")), side, "left")
    shared = shared.withColumn("shared_baskets", F.expr("shared_baskets + coalesce(size(array_intersect(large_a, large_b)), 0)"))
    both = _mirrored(shared, min_count).unionByName(partners_by_signature(signatures, k, min_count))
    return _ranked(both.groupBy("product", "related_product").agg(F.max("shared_baskets").alias("shared_baskets")), k)


def _pairs(items: DataFrame) -> DataFrame:
    """``a`` < ``b`` and ``shared_baskets`` of every two products that share a basket."""
    a = items.select("basket_id", F.col("product_name").alias("a"))
    b = items.select("basket_id", F.col("product_name").alias("b"))
    return a.join(b, "basket_id").where(F.col("a") < F.col("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_baskets"))


def _mirrored(pairs: DataFrame, min_count: int) -> DataFrame:
    """Each pair with enough shared baskets from both sides."""
    enough = pairs.where(F.col("shared_baskets") >= min_count)
    return enough.select(F.col("a").alias("product"), F.col("b").alias("related_product"), "shared_baskets").unionByName(
        enough.select(F.col("b").alias("product"), F.col("a").alias("related_product"), "shared_baskets"))


def _ranked(partners: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("product").orderBy(F.col("shared_baskets").desc(), F.col("related_product"))
    return (
        partners.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("product", F.col("rank").cast("int"), "related_product", "shared_baskets")
    )


def partners_by_signature(signatures: DataFrame, k: int, min_count: int) -> DataFrame:
    """For each product, the ``k`` partners with which it shares most large baskets, at least ``min_count`` of them.

    ``signature`` lists the large baskets that hold a product.  Products with one signature have the same partners but
    for themselves, so only signatures are compared, and ``k + 1`` names of each are enough.
    """
    def first(rows: DataFrame, group: str, *order: Column) -> DataFrame:
        return rows.withColumn("place", F.row_number().over(Window.partitionBy(group).orderBy(*order))).filter(f"place <= {k + 1}").drop("place")

    names = first(signatures.filter(F.size("signature") >= min_count), "signature", F.col("product_name"))
    baskets = names.select("signature").distinct().withColumn("basket", F.explode("signature"))
    alike = baskets.join(baskets.withColumnRenamed("signature", "other"), "basket").groupBy("signature", "other").agg(
        F.count(F.lit(1)).alias("shared_baskets")).filter(f"shared_baskets >= {min_count}")
    partners = first(alike.join(names.select(F.col("signature").alias("other"), F.col("product_name").alias("related_product")), "other"),
                     "signature", F.desc("shared_baskets"), F.col("related_product"))
    return signatures.join(partners, "signature").filter("product_name <> related_product").select(
        F.col("product_name").alias("product"), "related_product", "shared_baskets")


def approx_basket_reach(basket_lines: DataFrame) -> DataFrame:
    """Distinct baskets per product, counted exactly in two steps.

    Repeated lines of a product in a basket are dropped within each task and then by
    (product, basket), which spreads a popular product over all tasks; the counts that
    remain are summed per product.
    """
    once = basket_lines.select("product_name", "basket_id").filter("basket_id is not null").distinct()
    return basket_lines.select("product_name").distinct().join(
        once.groupBy(F.col("product_name").alias("_name")).agg(F.count("*").alias("n")), F.col("product_name").eqNullSafe(F.col("_name")), "left"
    ).select("product_name", F.coalesce("n", F.lit(0)).cast("long").alias("est_baskets"))
