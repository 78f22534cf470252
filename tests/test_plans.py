"""Plan shape: one shuffle of the seed rows, pruned scans, no Python in batch plans,
results independent of partitioning, and a hot product spread over many tasks."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stockpulse.operators import ledger as LG
from stockpulse.plans import analytics, questions, scenarios, stock, uploads


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_shuffles_seed_rows_once_and_prunes_columns(spark, data_dir):
    plan = _plan(analytics.product_summary(spark, f"{data_dir}/sf0.001"))
    assert plan.count("REPARTITION_BY_COL") == 1
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "row_seq" in line]
    assert scans and all("weather_condition" not in s and "seasonality" not in s for s in scans)


BATCH_QUERIES = [
    (analytics, "product_summary"), (analytics, "weekly_seasonality"), (analytics, "related_products"),
    (analytics, "dashboard_metrics"), (stock, "running_stock"), (stock, "deplete_batches"),
    (uploads, "clean_upload_lines"), (scenarios, "store_scenario_report"), (questions, "link_products"),
]


@pytest.mark.parametrize("module,name", BATCH_QUERIES)
def test_batch_plans_stay_in_the_jvm(spark, data_dir, module, name):
    plan = _plan(getattr(module, name)(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    root = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            s = sorted(map(tuple, analytics.product_summary(spark, root).collect()), key=str)
            r = sorted(map(tuple, stock.running_stock(spark, root).collect()))
            results.append((s, r))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_hot_product_is_spread_over_chunks(spark):
    """A product with a third of all events, all within one hour: the scan spreads it over many tasks and stays exact."""
    rnd = random.Random(5)
    t0 = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
    products = [("HOT", "X", 1.0, 50)] + [(f"P{i}", "X", 1.0, 10) for i in range(20)]
    events = []
    for txn in range(1, 3001):
        name = "HOT" if txn % 3 == 0 else f"P{rnd.randrange(20)}"
        kind = rnd.choice(["SALE", "SALE", "RESTOCK"])
        events.append((txn, t0 + dt.timedelta(seconds=rnd.randrange(3600)), name, rnd.randint(1, 9), kind))
    pm = spark.createDataFrame(products, "product_name string, category string, price double, current_inventory long")
    pos = spark.createDataFrame(events, "txn_id long, ts timestamp, product_name string, quantity long, transaction_type string")
    ledger = LG.ledger_entries(pos, pm)
    per_chunk = LG.in_runs(ledger, partitions=60).where("product_name = 'HOT'").groupBy("chunk").count().collect()
    assert len(per_chunk) >= 15
    assert max(r["count"] for r in per_chunk) <= 1000 / 10
    bal = LG.floored_balances(ledger, pm, partitions=60)
    # exactness against a step loop for the hot product
    hot = sorted((ts, txn, -q if k == "SALE" else q) for txn, ts, n, q, k in events if n == "HOT")
    b, expected = 50, {}
    for ts, txn, d in hot:
        b = max(0, b + d)
        expected[txn] = b
    got = {r["txn_id"]: r["balance_after"] for r in bal.where("product_name = 'HOT'").collect()}
    assert got == expected
