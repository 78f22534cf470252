"""Stream jobs over a store folder, run until the available input is read.

Each function treats a store table as a file stream source, runs the stream
with an ``availableNow`` trigger into a fresh folder under the session's
checkpoint folder, and returns the resulting table.  The same ``start_*``
functions in ``stockpulse.streaming`` run continuously on a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.operators import history as HI
from stockpulse.operators import ledger as LG
from stockpulse.operators import decisions as D
from stockpulse.operators import features as FT
from stockpulse.plans import analytics as A
from stockpulse.session import new_work_dir
from stockpulse.sources.tables import StoreTables, table_path
from stockpulse.streaming import batches as SB
from stockpulse.streaming import pos as SP
from stockpulse.streaming import questions as SQ
from stockpulse.streaming import uploads as SU


def stream_path(root: str, name: str) -> str:
    """A glob naming one table, accepted by file stream sources for a file or a folder."""
    path = table_path(root, name)
    return path[:-1] + "[" + path[-1] + "]"


def _run(query) -> None:
    """Wait for a stream that reads its available input, and raise its error if it failed."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def stream_ledger_entries(spark: SparkSession, root: str) -> DataFrame:
    """Validate the feed as a stream into a ledger table and a quarantine table."""
    t = StoreTables(spark, root)
    out = new_work_dir(spark, "stream_ledger_entries")
    _run(SP.start_ledger(SP.read_events(spark, stream_path(root, "pos_transactions")), t.product_master,
                         out, f"{out}/_checkpoint"))
    return SB.committed_rows(spark, f"{out}/ledger", f"{out}/_checkpoint").drop("batch_id")


def stream_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Running units sold per product and UTC day, kept by a stream; events too late for it go to a table of their own."""
    t = StoreTables(spark, root)
    out = new_work_dir(spark, "stream_daily_sales")
    events = SP.read_events(spark, stream_path(root, "pos_transactions"))
    late = SP.start_late_events(events, out, f"{out}/_late_checkpoint")
    _run(SP.start_daily_sales(events, t.product_master, out, f"{out}/_checkpoint"))
    _run(late)
    return SP.latest_daily_sales(spark, out, f"{out}/_checkpoint")


def _stock_stream(spark: SparkSession, root: str, name: str) -> str:
    """Run the chunked stock-balance stream into a fresh work folder."""
    t = StoreTables(spark, root)
    out = new_work_dir(spark, name)
    _run(SP.start_stock_balance(SP.read_events(spark, stream_path(root, "pos_transactions")), t.product_master,
                                out, f"{out}/_checkpoint"))
    return out


def stream_stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Closing floored stock per product, kept up to date chunk by chunk over the feed."""
    out = _stock_stream(spark, root, "stream_stock_ledger")
    return SP.closing_balances(spark, out, f"{out}/_checkpoint", StoreTables(spark, root).product_master)


def stockout_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Events that drove a product's stock from positive to zero, from the stream state."""
    out = _stock_stream(spark, root, "stockout_alerts")
    return SP.stockout_alert_rows(spark, out, f"{out}/_checkpoint", StoreTables(spark, root).product_master)


def summary_for(spark: SparkSession, root: str):
    """The rescoring function: product summary of touched products after rolling the ledger in.

    History, batches and quotes are stored by product once, when the stream starts.  A batch then reads
    only the parts that hold its own products.
    """
    t = StoreTables(spark, root)
    kept = new_work_dir(spark, "rescore_inputs")
    history = SB.keep_by_product(HI.build_daily(t.store_history), f"{kept}/history")
    batches = SB.keep_by_product(t.stock_batches, f"{kept}/batches")
    quotes = SB.keep_by_product(t.competitor_quotes, f"{kept}/quotes")

    def score(days: DataFrame, touched: DataFrame) -> DataFrame:
        daily = LG.roll_days(history(touched), days, t.product_master)
        hist = HI.analysis_view(daily, t.product_master, batches(touched))
        decided = D.with_decisions(FT.product_features(hist), A.AS_OF)
        s = A.summary(decided, quotes(touched))
        return s.select("product", "risk_level", "days_of_stock", "demand_trend_pct", "pricing_action",
                        "suggested_price", "expiry_risk")

    return score


def stream_rescore(spark: SparkSession, root: str) -> DataFrame:
    """Latest summary row of every product touched by the feed."""
    t = StoreTables(spark, root)
    out = new_work_dir(spark, "stream_rescore")
    _run(SP.start_rescore(SP.read_events(spark, stream_path(root, "pos_transactions")), t.product_master,
                          summary_for(spark, root), out, f"{out}/_checkpoint"))
    return SP.latest_by_batch(spark, f"{out}/summary", "product", f"{out}/_checkpoint")


def stream_question_tags(spark: SparkSession, root: str) -> DataFrame:
    """Question tags appended as questions are logged, each id once."""
    out = new_work_dir(spark, "stream_question_tags")
    _run(SQ.start_question_tags(SQ.read_questions(spark, stream_path(root, "shopper_questions")),
                                f"{out}/tags", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/tags")


def stream_upload_merge(spark: SparkSession, root: str) -> DataFrame:
    """The product table after applying uploads as they land."""
    t = StoreTables(spark, root)
    out = new_work_dir(spark, "stream_upload_merge")
    files = SU.read_upload_files(spark, stream_path(root, "upload_files"))
    _run(SU.start_upload_merge(files, lambda: StoreTables(spark, root).upload_lines, t.product_master, out, f"{out}/_checkpoint"))
    committed = SB.committed_batch(spark, f"{out}/_checkpoint")
    return SU.current_products(spark, out, t.product_master, before=committed + 1)


__all__ = [
    "stream_ledger_entries", "stream_daily_sales", "stream_stock_ledger", "stockout_alerts",
    "stream_rescore", "stream_question_tags", "stream_upload_merge",
]
