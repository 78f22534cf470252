"""Point-of-sale ledger: validation, floored stock balances and their effects.

Events are validated once (each ``txn_id`` counts once), signed, and applied in
``(ts, txn_id)`` order with the balance floored at zero after every step:
``b = max(0, b + delta)``.  That recurrence is not a floored running sum; with
``S_t`` the running sum from the opening stock it equals
``S_t - min(0, min(S_1..S_t))``.

The scan is computed in two levels so that no task holds a whole product's
events: events are cut into (product, chunk) groups, each group is
scanned on its own, and only one summary row per chunk (its total and lowest
prefix sum) is scanned per product.  Chunks are hours where only their summaries
are kept, and runs of about equal length in order of time where every event gets
its balance; a product with a third of all events is then spread over many
tasks, even if they all fall into one hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.numeric import utc_date
from stockpulse.session import written

VALID_TYPES = ("SALE", "RESTOCK")
DEFAULT_CHUNK_SECONDS = 3600


def unique_events(pos: DataFrame) -> DataFrame:
    """One row per ``txn_id``; redelivered copies are identical."""
    return pos.dropDuplicates(["txn_id"])


def classify_events(pos: DataFrame, products: DataFrame) -> DataFrame:
    """Each event once, with ``reason`` NULL when accepted.

    The first failing check is reported: quantity, then type, then product.  Where ``products`` has
    a ``known_from``, a product is unknown to events before that time.
    """
    events = unique_events(pos)
    since = F.col("known_from") if "known_from" in products.columns else F.lit(None).cast("timestamp")
    known = products.select(F.col("product_name").alias("_known_name"), since.alias("_since"))
    j = events.join(known, events["product_name"] == known["_known_name"], "left")
    t = F.col("transaction_type")
    reason = (
        F.when(F.col("quantity") <= 0, F.lit("bad_quantity"))
        .when(t.isNull() | ~t.isin(*VALID_TYPES), F.lit("bad_type"))
        .when(F.col("_known_name").isNull() | (F.col("ts") < F.col("_since")), F.lit("unknown_product"))
    )
    return j.select("txn_id", "ts", "product_name", "quantity", "transaction_type", reason.alias("reason"))


def signed(quantity: Column, ttype: Column) -> Column:
    return F.when(ttype == "SALE", -quantity).otherwise(quantity)


def ledger_entries(pos: DataFrame, products: DataFrame) -> DataFrame:
    """Accepted events as signed movements: SALE negative, RESTOCK positive."""
    ok = classify_events(pos, products).where(F.col("reason").isNull())
    return ok.select(
        "txn_id", "ts", "product_name", "transaction_type",
        signed(F.col("quantity"), F.col("transaction_type")).alias("signed_quantity"),
    )


def rejected_transactions(pos: DataFrame, products: DataFrame) -> DataFrame:
    bad = classify_events(pos, products).where(F.col("reason").isNotNull())
    return bad.select("txn_id", "product_name", "quantity", "transaction_type", "reason")


def opening_stock(products: DataFrame) -> DataFrame:
    return products.select(
        "product_name", F.coalesce(F.col("current_inventory"), F.lit(0).cast("long")).alias("opening")
    )


def chunk_of(ts: Column, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> Column:
    """Time chunk number of an instant (chunks are aligned to the Unix epoch)."""
    return F.floor(F.unix_micros(ts) / F.lit(float(chunk_seconds) * 1_000_000.0))


def chunk_scan(ledger: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """First level of the balance scan: running sums within each (product, chunk).

    ``L`` is the running sum of movements within the chunk in (ts, txn_id)
    order, ``L_min`` its running minimum and ``L_min_ex`` the minimum before
    the row (NULL for the chunk's first row).  Rows that have a ``chunk`` keep it.
    """
    c = F.col
    chunk = c("chunk") if "chunk" in ledger.columns else chunk_of(c("ts"), chunk_seconds)
    # Only the columns both uses of the scan need; an accepted event's type
    # is the sign of its movement and is restored at the end.
    ev = ledger.select("txn_id", "ts", "product_name", "signed_quantity", chunk.alias("chunk"))
    in_chunk = Window.partitionBy("product_name", "chunk").orderBy("ts", "txn_id")
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    return (
        ev.withColumn("L", F.sum("signed_quantity").over(upto))
        .withColumn("L_min", F.min("L").over(upto))
        .withColumn("L_min_ex", F.min("L").over(before))
    )


def combine_chunks(scanned: DataFrame, products: DataFrame) -> DataFrame:
    """Second level of the balance scan: carry each chunk's start balance forward.

    ``scanned`` holds the output of ``chunk_scan`` (or the same columns kept
    incrementally by a stream).  Only one summary row per chunk (its total
    and lowest running sum) is ordered per product; the result is the
    balance before and after every event.
    """
    c = F.col
    zero = F.lit(0).cast("long")
    chunks = scanned.groupBy("product_name", "chunk").agg(
        F.sum("signed_quantity").alias("D"), F.min("L").alias("m")
    )
    earlier = Window.partitionBy("product_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (
        chunks.join(opening_stock(products), "product_name", "left")
        .withColumn("opening", F.coalesce(c("opening"), zero))
        .withColumn("base", c("opening") + F.coalesce(F.sum("D").over(earlier), zero))
        .withColumn("prev_min", F.min(c("base") + c("m")).over(earlier))
        .select("product_name", "chunk", "opening", "base", "prev_min")
    )
    j = scanned.join(chunks, ["product_name", "chunk"])
    s = c("base") + c("L")
    after = s - F.least(zero, F.least(c("prev_min"), c("base") + c("L_min")))
    m_ex = F.least(c("prev_min"), c("base") + c("L_min_ex"))
    prev = F.when(m_ex.isNull(), c("opening")).otherwise((s - c("signed_quantity")) - F.least(zero, m_ex))
    ttype = F.when(c("signed_quantity") < 0, F.lit("SALE")).otherwise(F.lit("RESTOCK"))
    return j.select(
        "txn_id", "ts", "product_name", ttype.alias("transaction_type"), "signed_quantity",
        prev.alias("balance_before"), after.alias("balance_after"), utc_date(c("ts")).alias("day"),
    )


def in_runs(ledger: DataFrame, partitions: int | None = None) -> DataFrame:
    """The ledger stored in order of product and time, with the run of rows, its ``chunk``, that each is in.

    Runs are the ranges of a range partitioning and so of about equal length, however the events lie in time.
    """
    n = partitions or int(ledger.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return written(ledger.select("txn_id", "ts", "product_name", "signed_quantity").repartitionByRange(
        n, "product_name", "ts", "txn_id").withColumn("chunk", F.spark_partition_id()), "ledger_runs")


def floored_balances(ledger: DataFrame, products: DataFrame, partitions: int | None = None) -> DataFrame:
    """Balance before and after every ledger row, floored at 0 at each step.

    ``ledger`` has txn_id, ts, product_name, transaction_type, signed_quantity.
    The opening balance is the product's current inventory (NULL reads 0).
    The stored runs feed both the chunk summaries and the per-event result.
    """
    return combine_chunks(chunk_scan(in_runs(ledger, partitions)), products)


def running_stock(balances: DataFrame) -> DataFrame:
    return balances.select("txn_id", "product_name", "balance_after")


def _quantities(ttype: str) -> Column:
    return F.when(F.col("transaction_type") == ttype, F.abs(F.col("signed_quantity"))).otherwise(F.lit(0).cast("long"))


def daily_stock_ledger(balances: DataFrame) -> DataFrame:
    """Per product and UTC day with events: opening, closing, sold, restocked."""
    order = F.struct("ts", "txn_id")
    return balances.groupBy("product_name", "day").agg(
        F.min_by("balance_before", order).alias("opening"),
        F.max_by("balance_after", order).alias("closing"),
        F.sum(_quantities("SALE")).alias("sold"),
        F.sum(_quantities("RESTOCK")).alias("restocked"),
    )


def apply_transactions(balances: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: opening and closing stock, units sold and restocked, events.

    Per-product figures are partial aggregates merged after the shuffle, so a
    hot product costs one row per map task, not one task for all its events.
    """
    per_product = balances.groupBy("product_name").agg(
        F.max_by("balance_after", F.struct("ts", "txn_id")).alias("closing"),
        F.sum(_quantities("SALE")).alias("units_sold"),
        F.sum(_quantities("RESTOCK")).alias("units_restocked"),
        F.count(F.lit(1)).alias("events"),
    )
    zero = F.lit(0).cast("long")
    return opening_stock(products).join(per_product, "product_name", "left").select(
        "product_name",
        F.col("opening").alias("opening_inventory"),
        F.coalesce(F.col("closing"), F.col("opening")).alias("closing_inventory"),
        F.coalesce(F.col("units_sold"), zero).alias("units_sold"),
        F.coalesce(F.col("units_restocked"), zero).alias("units_restocked"),
        F.coalesce(F.col("events"), zero).alias("events"),
    )


def next_products(products: DataFrame, closing: DataFrame) -> DataFrame:
    """The product table with closing stock written back."""
    return products.join(closing.select("product_name", "closing_inventory"), "product_name", "left").select(
        "product_name", "category", "price",
        F.coalesce(F.col("closing_inventory"), F.col("current_inventory")).alias("current_inventory"),
    )


def units_sold(ledger: DataFrame) -> DataFrame:
    """Total accepted SALE units per product, oversells in full."""
    return ledger.where(F.col("transaction_type") == "SALE").groupBy("product_name").agg(
        F.sum(-F.col("signed_quantity")).alias("sold")
    )


def roll_daily(daily: DataFrame, balances: DataFrame, products: DataFrame) -> DataFrame:
    """Fold each day's sales and closing stock into the daily history.

    Existing rows add the day's SALE units and take the closing stock; new
    rows take the product table's price.  Rows without events are unchanged.
    """
    return roll_days(daily, daily_stock_ledger(balances), products)


def chunk_positions(summaries: DataFrame, products: DataFrame) -> DataFrame:
    """Per (product, day): units sold and restocked and the closing stock, from chunk summaries alone.

    ``summaries`` has product_name, chunk, D (net movement), m (lowest
    running sum within the chunk) and sold (SALE units).  Hour chunks lie
    within one UTC day, and the balance at a chunk's end is
    ``S - min(0, lowest S so far)``, so one row per chunk is enough.
    """
    zero = F.lit(0).cast("long")
    earlier = Window.partitionBy("product_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("product_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, 0)
    c = (
        summaries.join(opening_stock(products), "product_name")
        .withColumn("base", F.col("opening") + F.coalesce(F.sum("D").over(earlier), zero))
        .withColumn("low", F.min(F.col("base") + F.col("m")).over(upto))
        .withColumn("end", F.col("base") + F.col("D") - F.least(zero, F.col("low")))
        .withColumn("day", F.date_from_unix_date(F.floor(F.col("chunk") * F.lit(float(DEFAULT_CHUNK_SECONDS)) / 86400.0).cast("int")))
    )
    return c.groupBy("product_name", "day").agg(
        F.sum("sold").alias("sold"), F.sum(F.col("D") + F.col("sold")).alias("restocked"), F.max_by("end", "chunk").alias("closing")
    )


def stock_days(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """The same rows as ``daily_stock_ledger``, without a balance for every event.

    Events are reduced to one summary per (product, hour) before stock is carried forward.
    """
    summaries = chunk_scan(ledger).groupBy("product_name", "chunk").agg(
        F.sum("signed_quantity").alias("D"), F.min("L").alias("m"), F.sum(F.greatest(-F.col("signed_quantity"), F.lit(0))).alias("sold"))
    days = chunk_positions(summaries, products).join(opening_stock(products), "product_name")
    before = F.lag("closing").over(Window.partitionBy("product_name").orderBy("day"))
    return days.select("product_name", "day", F.coalesce(before, F.col("opening")).alias("opening"), "closing", "sold", "restocked")


def closing_stock(days: DataFrame, products: DataFrame) -> DataFrame:
    """``closing_inventory`` of every product: that of its last day with events, else its opening stock."""
    last = days.groupBy("product_name").agg(F.max_by("closing", "day").alias("closing"))
    return opening_stock(products).join(last, "product_name", "left").select(
        "product_name", F.coalesce("closing", "opening").alias("closing_inventory"))


def roll_days(daily: DataFrame, days: DataFrame, products: DataFrame) -> DataFrame:
    """Fold per-day sales and closing stock (product_name, day, sold, closing) into the daily history."""
    prices = products.select("product_name", F.col("price").alias("new_price"))
    return fold_days(daily, days.select("product_name", "day", "sold", "closing").join(prices, "product_name", "left"))


def fold_days(daily: DataFrame, days: DataFrame) -> DataFrame:
    """``roll_days`` where ``days`` brings the price that a new row takes, ``new_price``."""
    days = days.select("product_name", F.col("day").alias("sale_date"), "sold", "closing", "new_price")
    j = daily.withColumn("_exists", F.lit(True)).join(days, ["product_name", "sale_date"], "full_outer")
    exists = F.col("_exists").isNotNull()
    return j.select(
        "product_name",
        "sale_date",
        (F.coalesce(F.col("sales"), F.lit(0).cast("long")) + F.coalesce(F.col("sold"), F.lit(0).cast("long"))).alias("sales"),
        F.coalesce(F.col("closing"), F.col("inventory")).alias("inventory"),
        F.when(exists, F.col("price")).otherwise(F.col("new_price")).alias("price"),
    )


def deplete_batches(batches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Batch quantities after sales consume non-empty batches, first-expiring first.

    With ``C`` the running quantity of non-empty batches in order of expiry
    (unknown expiry first, ties by batch id) and ``sold`` the product's total,
    a batch keeps ``least(quantity, greatest(0, C - sold))``.
    """
    return deplete(batches, units_sold(ledger))


def deplete(batches: DataFrame, sold: DataFrame) -> DataFrame:
    """``deplete_batches`` by units ``sold`` per product."""
    order = Window.partitionBy("product_name").orderBy(F.col("expiry_date").asc_nulls_first(), "batch_id")
    running = F.sum(F.when(F.col("quantity") > 0, F.col("quantity")).otherwise(F.lit(0).cast("long"))).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    b = batches.join(sold, "product_name", "left").withColumn("C", running)
    sold_col = F.coalesce(F.col("sold"), F.lit(0).cast("long"))
    remaining = F.when(
        F.col("quantity") > 0,
        F.least(F.col("quantity"), F.greatest(F.lit(0).cast("long"), F.col("C") - sold_col)),
    ).otherwise(F.col("quantity"))
    return b.select("batch_id", "product_name", remaining.alias("quantity"), "expiry_date", "entry_date")


def apply_sales_to_latest(features: DataFrame, ledger: DataFrame) -> DataFrame:
    """Fold total sales into each product's latest history row; no new dates."""
    sold = units_sold(ledger).withColumnRenamed("product_name", "product")
    s = F.coalesce(F.col("sold"), F.lit(0).cast("long"))
    return features.join(sold, "product", "left").select(
        "product",
        F.col("last_date").alias("date"),
        (F.col("last_day_sales") + s).alias("sales"),
        F.greatest(F.lit(0).cast("long"), F.col("current_inventory") - s).alias("inventory"),
    )


def stock_reconciliation(closing: DataFrame, depleted: DataFrame) -> DataFrame:
    """Ledger stock against stock left in batches; restocks make them drift."""
    in_batches = depleted.groupBy("product_name").agg(F.sum("quantity").alias("batch_quantity"))
    j = closing.join(in_batches, "product_name", "left")
    bq = F.coalesce(F.col("batch_quantity"), F.lit(0).cast("long"))
    return j.select(
        "product_name", "closing_inventory", bq.alias("batch_quantity"), (F.col("closing_inventory") - bq).alias("drift")
    )


def stock_reconciliation_by_day(days: DataFrame, products: DataFrame, batches: DataFrame) -> DataFrame:
    """Ledger stock against batch stock at the end of each day with events, and the day on which they first part.

    Sales empty batches one after the other, so a product's batches together hold what its
    sales so far have left of their total.
    """
    held = batches.groupBy("product_name").agg(
        F.sum(F.greatest("quantity", F.lit(0))).alias("full"), F.sum(F.least("quantity", F.lit(0))).alias("below"))
    order = Window.partitionBy("product_name").orderBy("day")
    sold = F.sum("sold").over(order.rowsBetween(Window.unboundedPreceding, 0))
    start = opening_stock(products).join(held, "product_name", "left").na.fill(0, ["full", "below"]).withColumnRenamed("opening", "stock")
    rows = days.drop("opening").join(start, "product_name").withColumn(
        "batch_quantity", F.col("below") + F.greatest(F.lit(0), F.col("full") - sold)).withColumn(
        "drift", F.col("closing") - F.col("batch_quantity"))
    untouched = F.col("stock") - F.col("full") - F.col("below")
    changed = rows.withColumn("drift_change", F.col("drift") - F.coalesce(F.lag("drift").over(order), untouched))
    first = F.min(F.when(F.col("drift_change") != 0, F.col("day"))).over(Window.partitionBy("product_name"))
    return changed.select("product_name", "day", F.col("closing").alias("closing_inventory"), "batch_quantity", "drift",
                          "drift_change", first.alias("drift_start"))


def stockout_alerts(balances: DataFrame) -> DataFrame:
    """Events that take a positive balance to zero."""
    return balances.where((F.col("balance_before") > 0) & (F.col("balance_after") == 0)).select(
        "txn_id", "product_name", "ts"
    )


def heavy_hitters(pos: DataFrame, products: DataFrame, share: float = 0.01) -> DataFrame:
    """Products whose accepted SALE units reach ``share`` of the total.

    Units are summed per product before any join (map-side partial
    aggregation keeps one counter per product per task), and the validation
    join then touches one row per product.
    """
    events = unique_events(pos).where(
        (F.col("quantity") > 0) & (F.col("transaction_type") == "SALE")
    )
    per_product = events.groupBy("product_name").agg(F.sum("quantity").alias("units"))
    known = per_product.join(products.select("product_name"), "product_name", "left_semi")
    total = known.agg(F.sum("units")).scalar()
    return known.where(F.col("units") >= F.lit(share) * total).select(
        "product_name", F.col("units").cast("long").alias("est_units"), (F.col("units") / total).alias("est_share")
    )
