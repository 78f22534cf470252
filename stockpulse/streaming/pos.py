"""Point-of-sale feed as a stream.

Events arrive in ``txn_id`` order, up to three days behind each other in event
time, and redelivered copies recur.  Every job here:

* reads the feed with a file stream source and an event-time watermark of
  ``LATENESS`` (events never trail the newest event by more than that);
* drops copies with ``dropDuplicatesWithinWatermark`` on ``txn_id``;
* validates against the product table with a stream-static join;
* writes each micro-batch under its batch id (overwrite) and marks it when done
  (``batches.start``), so a batch replayed after a restart adds nothing.

The floored stock balance needs events in event-time order.  Its scan has two
levels (see ``stockpulse.operators.ledger``): running sums within each
(product, hour) chunk, then a carry from chunk to chunk.  The stream keeps the
first level up to date per micro-batch for the chunks the batch touched (a
late event re-sorts only its own hour, and a hot product is spread over one
chunk per hour); the second level reads one summary row per chunk when
balances are read, so the result is exact whatever the order of arrival.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockpulse.functions.numeric import utc_date
from stockpulse.operators import ledger as LG
from stockpulse.operators.ledger import VALID_TYPES
from stockpulse.streaming.batches import add_run, committed_batch, committed_rows, parts_of, read_runs, runs_upto, start

LATENESS = "3 days"


def read_events(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The feed as a stream (``path`` is a folder or glob of Parquet files)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path).select("txn_id", "ts", "product_name", "quantity", "transaction_type")


#: What is kept of an event that fails a check.
REJECTED = ("txn_id", "product_name", "quantity", "transaction_type", "reason")


def classified(events: DataFrame, products: DataFrame) -> DataFrame:
    """Each event once, with the first failing check (NULL when accepted)."""
    unique = events.withWatermark("ts", LATENESS).dropDuplicatesWithinWatermark(["txn_id"])
    known = products.select(F.col("product_name").alias("_known_name"),
                            F.coalesce(F.col("current_inventory"), F.lit(0).cast("long")).alias("opening"))
    j = unique.join(known, unique["product_name"] == known["_known_name"], "left")
    t = F.col("transaction_type")
    reason = (
        F.when(F.col("quantity") <= 0, F.lit("bad_quantity"))
        .when(t.isNull() | ~t.isin(*VALID_TYPES), F.lit("bad_type"))
        .when(F.col("_known_name").isNull(), F.lit("unknown_product"))
    )
    return j.select("txn_id", "ts", "product_name", "quantity", "transaction_type", "opening", reason.alias("reason"))


def _batch_writer(out: str, name: str) -> Callable[[DataFrame, int], None]:
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/{name}/batch_id={batch_id}")
    return write


# ------------------------------------------------------------ ledger stream

def start_ledger(events: DataFrame, products: DataFrame, out: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Signed ledger rows to ``out/ledger`` and rejected events to ``out/rejected``."""
    c = classified(events, products)

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        ok = df.where(F.col("reason").isNull()).select(
            "txn_id", "ts", "product_name", "transaction_type",
            LG.signed(F.col("quantity"), F.col("transaction_type")).alias("signed_quantity"),
        )
        ok.write.mode("overwrite").parquet(f"{out}/ledger/batch_id={batch_id}")
        df.where(F.col("reason").isNotNull()).select(*REJECTED).write.mode("overwrite").parquet(f"{out}/rejected/batch_id={batch_id}")
        df.unpersist()

    return start(c, write, checkpoint, available_now)


# ------------------------------------------------------------ daily sales

def start_daily_sales(events: DataFrame, products: DataFrame, out: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Running SALE units per product and UTC day; each batch writes its updated totals."""
    c = classified(events, products).where(F.col("reason").isNull() & (F.col("transaction_type") == "SALE"))
    agg = c.groupBy("product_name", F.window("ts", "1 day").alias("w")).agg(F.sum("quantity").alias("units_sold"))
    rows = agg.select("product_name", utc_date(F.col("w.start")).alias("sale_day"), "units_sold")
    return start(rows, _batch_writer(out, "daily"), checkpoint, available_now, mode="update")


def latest_daily_sales(spark: SparkSession, out: str, checkpoint: str | None = None) -> DataFrame:
    """Latest running total per (product, day); with ``checkpoint``, committed batches only."""
    d = spark.read.parquet(f"{out}/daily") if checkpoint is None else committed_rows(spark, f"{out}/daily", checkpoint)
    return d.groupBy("product_name", "sale_day").agg(F.max_by("units_sold", "batch_id").alias("units_sold"))


# ------------------------------------------------------------ late events

def start_late_events(events: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Events more than ``LATENESS`` behind the newest one so far, to ``out/late``.

    The watermark makes the other streams drop such events without a trace.  A batch counts its own
    events as seen, so whatever another stream over the same feed drops is here, however that
    one cuts its batches; some events here may have reached it in time.  Each batch reads only
    the newest time that the batch before has left in ``out/newest``.
    """
    spark = events.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        times = batch.agg(F.max("ts").alias("newest"))
        if batch_id:
            times = times.unionByName(spark.read.parquet(f"{out}/newest/batch_id={batch_id - 1}")).agg(F.max("newest").alias("newest"))
        times.coalesce(1).write.mode("overwrite").parquet(f"{out}/newest/batch_id={batch_id}")
        newest = spark.read.parquet(f"{out}/newest/batch_id={batch_id}").first()[0]
        batch.where(F.col("ts") < F.lit(newest) - F.expr(f"interval {LATENESS}")).write.mode("overwrite").parquet(f"{out}/late/batch_id={batch_id}")

    return start(events, write, checkpoint, available_now)


# ------------------------------------------------------------ stock state

CHUNKS = "product_name string, chunk long, D long, m long, sold long"
CHUNK_KEY = ["product_name", "chunk"]


def split_batch(batch: DataFrame, batch_id: int, out: str) -> DataFrame:
    """Store a micro-batch once, put its rejected events in ``out/rejected`` and return the accepted ones."""
    path = f"{out}/classified/batch_id={batch_id}"
    batch.write.mode("overwrite").parquet(path)
    stored = batch.sparkSession.read.schema(batch.schema).parquet(path)
    stored.where(F.col("reason").isNotNull()).select(*REJECTED).write.mode("overwrite").parquet(f"{out}/rejected/batch_id={batch_id}")
    return stored.where(F.col("reason").isNull())


def update_chunks(batch: DataFrame, batch_id: int, out: str) -> None:
    """Append a micro-batch's accepted events and refresh the chunks it touched.

    The events go to ``out/ledger`` (by UTC day and batch).  For every
    (product, hour) chunk the batch touched, its summary (net movement ``D``,
    lowest running sum ``m`` and SALE units ``sold``) is recomputed from the
    ledger folders of the touched days only and added to ``out/chunks``.
    """
    spark = batch.sparkSession
    rows = batch.select(
        "txn_id", "ts", "product_name", "transaction_type",
        LG.signed(F.col("quantity"), F.col("transaction_type")).alias("signed_quantity"),
        utc_date(F.col("ts")).alias("day"), F.lit(batch_id).alias("batch_id"),
    )
    days = [r[0] for r in rows.select("day").distinct().collect()]
    if not days:
        add_run(spark.createDataFrame([], CHUNKS), f"{out}/chunks", batch_id, CHUNKS, CHUNK_KEY)
        return
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(f"{out}/ledger")
    touched = rows.select("product_name", LG.chunk_of(F.col("ts")).alias("chunk")).distinct()
    ledger = (
        spark.read.option("basePath", f"{out}/ledger").parquet(*[f"{out}/ledger/day={day}" for day in days])
        .where(F.col("batch_id") <= batch_id)
        .withColumn("chunk", LG.chunk_of(F.col("ts")))
        .join(touched, CHUNK_KEY, "left_semi")
        .drop("chunk")
    )
    sold = F.when(F.col("signed_quantity") < 0, -F.col("signed_quantity")).otherwise(F.lit(0).cast("long"))
    summaries = LG.chunk_scan(ledger).groupBy(*CHUNK_KEY).agg(
        F.sum("signed_quantity").alias("D"), F.min("L").alias("m"), F.sum(sold).alias("sold")
    )
    add_run(summaries, f"{out}/chunks", batch_id, CHUNKS, CHUNK_KEY)


def latest_chunks(spark: SparkSession, out: str, upto: int, parts: list[int] | None = None) -> DataFrame:
    """The latest summary of every chunk written by batches up to ``upto``, or of those in some ``parts``."""
    return read_runs(spark, f"{out}/chunks", runs_upto(upto), CHUNKS, CHUNK_KEY, parts).drop("batch", "part")


def start_stock_balance(events: DataFrame, products: DataFrame, out: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the floored-balance scan up to date, chunk by chunk.

    Each micro-batch appends its accepted events to ``out/ledger`` and
    recomputes the first level of the scan only for the (product, hour)
    chunks it touched, reading just their days (``update_chunks``).  A late
    event re-sorts only its own hour, a hot product is spread over one chunk
    per hour, and no state grows with a product's share of the feed.  Rejected
    events go to ``out/rejected`` with the first check they fail.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        update_chunks(split_batch(batch, batch_id, out), batch_id, out)

    return start(classified(events, products), apply, checkpoint, available_now)


def closing_balances(spark: SparkSession, out: str, checkpoint: str, products: DataFrame) -> DataFrame:
    """Closing floored stock per product from the latest summary of each chunk.

    With ``S`` the running sum from the opening stock, the closing balance is
    ``S_end - min(0, min S)``, and ``min S`` is the least of each chunk's
    start plus its lowest running sum: one row per chunk is read, never the
    events.  Products without events keep their opening stock.
    """
    latest = latest_chunks(spark, out, committed_batch(spark, checkpoint))
    zero = F.lit(0).cast("long")
    earlier = Window.partitionBy("product_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = latest.join(LG.opening_stock(products), "product_name").select(
        "product_name", "opening", "D",
        (F.col("opening") + F.coalesce(F.sum("D").over(earlier), zero) + F.col("m")).alias("low"),
    )
    per_product = chunks.groupBy("product_name").agg(
        F.sum("D").alias("total"), F.min("low").alias("low"), F.max("opening").alias("opening")
    )
    closing = per_product.select(
        "product_name", (F.col("opening") + F.col("total") - F.least(zero, F.col("low"))).alias("closing")
    )
    return LG.opening_stock(products).join(closing, "product_name", "left").select(
        "product_name", F.coalesce(F.col("closing"), F.col("opening")).alias("closing_inventory")
    )


def stockout_alert_rows(spark: SparkSession, out: str, checkpoint: str, products: DataFrame) -> DataFrame:
    """Events that take a positive balance to zero, over the streamed ledger."""
    ledger = committed_rows(spark, f"{out}/ledger", checkpoint).drop("batch_id", "day")
    return LG.stockout_alerts(LG.floored_balances(ledger, products))


# ------------------------------------------------------------ rescoring

def start_rescore(events: DataFrame, products: DataFrame, score: Callable[[DataFrame, DataFrame], DataFrame],
                  out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per micro-batch: refresh the touched chunks and rescore the touched products.

    ``score(days, touched)`` returns the summary rows of the touched products
    given their per-day sales and closing stock over the whole feed so far
    (derived from one summary row per chunk, never from the events); the rows
    are written to ``out/summary`` under the batch id.
    """
    spark = events.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        accepted = split_batch(batch, batch_id, out)
        update_chunks(accepted, batch_id, out)
        touched = accepted.select("product_name").distinct()
        if parts := parts_of(touched):
            chunks = latest_chunks(spark, out, batch_id, parts).join(touched, "product_name", "left_semi")
            score(LG.chunk_positions(chunks, products), touched).write.mode("overwrite").parquet(f"{out}/summary/batch_id={batch_id}")

    return start(classified(events, products), write, checkpoint, available_now)


def latest_by_batch(spark: SparkSession, path: str, key: str, checkpoint: str | None = None) -> DataFrame:
    """Latest row per key over batch folders; with ``checkpoint``, committed batches only."""
    d = spark.read.parquet(path) if checkpoint is None else committed_rows(spark, path, checkpoint)
    cols = [x for x in d.columns if x not in (key, "batch_id")]
    latest = d.groupBy(key).agg(F.max_by(F.struct(*cols), "batch_id").alias("r"))
    return latest.select(key, *[F.col(f"r.{x}").alias(x) for x in cols])

