"""What to do next and whether it worked: orders, clearance prices, competitors' cuts and past risk levels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.numeric import round_even
from stockpulse.operators.features import forecast_units
from stockpulse.operators.history import category_key, shelf_lives
from stockpulse.operators.outlook import unsold_stock

#: Days of demand that an order covers, unless the product spoils sooner.
COVER_DAYS = 14
#: A clearance looks at stock that expires within so many days, and takes at most so many percent off.
CLEARANCE_DAYS, MAX_DISCOUNT = 30, 50
#: Percent more sales for each percent of discount, and percent fewer for each percent that a competitor goes down.
DISCOUNT_LIFT, COMPETITOR_PULL = 2, 0.7


def reorder_plan(features: DataFrame, waste: DataFrame, rules: DataFrame, as_of: dt.date) -> DataFrame:
    """What to order now so that stock covers the forecast, but no more than sells before it spoils.

    ``waste`` is the result of ``expiry_waste``: units that will spoil within the days covered do not
    count as stock.  Products that no longer sell are not ordered.
    """
    keyed = features.where("avg7 > 0").withColumn("cat_key", category_key("category"))
    life = shelf_lives(features.select(category_key("category").alias("cat_key")).distinct(), rules)
    covered = keyed.join(life, "cat_key", "left").withColumn("cover_days", F.least(F.lit(COVER_DAYS), F.col("shelf_life_days")).cast("int"))
    days = F.datediff("expiry_date", F.lit(as_of))
    # Hundredths as decimals, so that no unit is lost to the rounding of a sum.
    spoils = waste.where(days <= COVER_DAYS).select(
        F.col("product_name").alias("product"), days.alias("days"), F.col("unsold_units").cast("decimal(20,2)").alias("unsold"))
    lost = covered.select("product", "cover_days").join(spoils, "product").where("days <= cover_days").groupBy("product").agg(F.sum("unsold").alias("lost"))
    stocked = covered.join(lost, "product", "left").withColumn(
        "usable_stock", F.expr("greatest(0L, CAST(floor(current_inventory - coalesce(lost, 0)) AS BIGINT))"))

    start = F.struct(F.lit(0).cast("long").alias("units"), F.lit(None).cast("int").alias("day"))

    def sell(sold: Column, day: Column) -> Column:
        units = sold["units"] + forecast_units(F.col("avg7"), F.col("trend"), day)
        return F.struct(units.alias("units"), F.coalesce(sold["day"], F.when(units > F.col("usable_stock"), day)).alias("day"))

    ahead = F.filter(F.sequence(F.lit(1), F.lit(COVER_DAYS)), lambda day: day <= F.col("cover_days"))
    planned = stocked.withColumn("sold", F.aggregate(ahead, start, sell)).withColumn("order_units", F.col("sold.units") - F.col("usable_stock"))
    return planned.where("order_units > 0").select(
        "product", "cover_days", F.col("sold.units").alias("demand_units"), "usable_stock", "order_units",
        (F.col("order_units") * F.col("current_price")).alias("order_value"),
        F.date_add(F.lit(as_of), F.col("sold.day") - 1).alias("runs_out_on"))


def clearance_prices(batches: DataFrame, baseline: DataFrame, as_of: dt.date) -> DataFrame:
    """The smallest whole discount that sells all stock which would expire unsold within a month.

    ``baseline`` has ``product``, price ``p`` and daily sales ``q``.  Every discount is tried on the batches of
    the products concerned only.  Selling goes on until nothing is left, so by any day a product has sold
    ``q`` units for each day so far or all that it ever sells, whichever is less.
    """
    stock = batches.filter("quantity > 0").join(baseline.select(F.col("product").alias("product_name"), "p", "q"), "product_name")
    days = F.datediff("expiry_date", F.lit(as_of))
    now = unsold_stock(stock, as_of, "product_name").withColumn("at_risk", F.coalesce(
        (round_even(F.col("unsold"), 2) > 0) & days.between(1, CLEARANCE_DAYS), F.lit(False)))
    until = F.max(F.when(F.col("at_risk"), days)).over(Window.partitionBy("product_name"))
    offers = now.drop("unsold").withColumn("until", until).where("until IS NOT NULL").withColumn(
        "discount", F.explode(F.sequence(F.lit(0), F.lit(MAX_DISCOUNT)))).withColumns({
            "q": F.col("q") * (1 + F.lit(DISCOUNT_LIFT) * F.col("discount") / 100), "p": F.col("p") * (1 - F.col("discount") / 100)})
    outcome = unsold_stock(offers, as_of, "product_name", "discount").groupBy("product_name", "discount").agg(
        F.sum(F.when(F.col("at_risk"), round_even(F.col("unsold"), 2))).alias("left"),
        F.max("p").alias("price"),
        (F.max("p") * F.least(F.max("q") * F.max("until"), F.sum(F.col("quantity") - F.col("unsold")))).alias("revenue"))
    offer = F.struct("discount", "left", "price", "revenue")
    clears = (F.col("discount") > 0) & ((F.col("left") == 0) | (F.col("discount") == MAX_DISCOUNT))
    best = outcome.groupBy("product_name").agg(F.min(F.when(F.col("discount") == 0, offer)).alias("now"), F.min(F.when(clears, offer)).alias("best"))
    return best.select(
        F.col("product_name").alias("product"), round_even(F.col("now.left"), 2).alias("units_at_risk"),
        F.col("best.discount").alias("discount_pct"), round_even(F.col("best.price"), 2).alias("clearance_price"),
        round_even(F.col("best.left"), 2).alias("unsold_units"), round_even(F.col("best.revenue") - F.col("now.revenue"), 2).alias("revenue_change"))


def competitor_price_cuts(quotes: DataFrame, history: DataFrame) -> DataFrame:
    """Every price that a competitor lowered, the loss of demand to expect and what sales really did.

    Cuts and history rows of a product are put in one order of time, where a cut comes before the row of
    its own date.  The row before a cut then holds the mean sales up to it, the row after it those from it on.
    """
    priced = quotes.where("price > 0").groupBy(F.col("product_name").alias("product"), "competitor", "quote_date").agg(F.max("price").alias("new_price"))
    old = F.lag("new_price").over(Window.partitionBy("product", "competitor").orderBy("quote_date"))
    cuts = priced.withColumn("old_price", old).where("new_price < old_price").withColumnRenamed("quote_date", "date")
    order = Window.partitionBy("product").orderBy("date")
    rows = history.select(
        "product", "date",
        F.struct("price", F.avg("sales").over(order.rowsBetween(-6, 0)).alias("sales")).alias("so_far"),
        F.struct(F.avg("sales").over(order.rowsBetween(0, 6)).alias("sales")).alias("from_here"))
    line = Window.partitionBy("product").orderBy("date", F.col("so_far").isNotNull())
    placed = cuts.unionByName(rows, allowMissingColumns=True).withColumns({
        "before": F.last("so_far", ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, -1)),
        "after": F.first("from_here", ignorenulls=True).over(line.rowsBetween(1, Window.unboundedFollowing))})
    loss = F.lit(COMPETITOR_PULL) * ((F.col("old_price") - F.col("new_price")) / F.col("old_price") * 100)
    before, after = F.col("before.sales"), F.col("after.sales")
    return placed.where("so_far IS NULL AND (before IS NOT NULL OR after IS NOT NULL)").select(
        "product", "competitor", F.col("date").alias("quote_date"), "old_price", "new_price",
        (F.col("new_price") < F.col("before.price")).alias("undercuts"),
        round_even(-loss, 1).alias("expected_change_pct"),
        F.when(loss > 10, "MATCH_PRICE").otherwise("MONITOR").alias("verdict"),
        before.alias("sales_before"), after.alias("sales_after"),
        F.when(before != 0, round_even((after - before) / before * 100, 1)).alias("actual_change_pct"))


def risk_backtest(listings: DataFrame, history: DataFrame, first: dt.date) -> DataFrame:
    """What happened in the seven days after each risk rule fired.

    ``listings`` has one row per ``product`` and ``as_of``, every seventh day from ``first``, with the rule,
    level, stock and mean sales known then.  Listings without a history row in their week are left out.
    """
    week = F.expr(f"date_add(DATE'{first}', CAST(floor(datediff(date, DATE'{first}') / 7) * 7 AS INT))")
    weeks = history.groupBy("product", week.alias("as_of")).agg(
        F.avg("sales").alias("mean"), F.sum("sales").alias("sold"), F.min("inventory").alias("lowest"))
    sums = listings.join(weeks, ["product", "as_of"]).groupBy("risk_rule", "risk_level").agg(
        F.count("*").alias("listings"), F.count_if(F.col("lowest") <= 0).alias("ran_out"), F.sum("mean").alias("mean"),
        F.sum("avg7").alias("before"), F.sum("sold").alias("sold"), F.sum("current_inventory").alias("stock"))

    def share(part: str, whole: str) -> Column:
        return F.expr(f"100D * ({part}) / nullif({whole}, 0)")

    return sums.select(
        F.col("risk_rule").cast("int").alias("risk_rule"), "risk_level", "listings", share("ran_out", "listings").alias("ran_out_pct"),
        share("mean - before", "before").alias("sales_growth_pct"), share("sold", "stock").alias("stock_sold_pct"))
