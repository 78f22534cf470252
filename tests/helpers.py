"""Small frames built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

HISTORY_SCHEMA = ("product string, category string, date date, sales long, inventory long, price double, "
                  "expiry_date date, sales_velocity double")


def history(spark: SparkSession, product: str, sales: list[int], stock: int, price: float = 100.0,
            start: dt.date = dt.date(2024, 1, 1), expiry: dt.date | None = None,
            prices: list[float] | None = None) -> DataFrame:
    """Daily rows from ``start``; every row holds ``stock`` except the latest, which matters."""
    rows = []
    for i, s in enumerate(sales):
        p = prices[i] if prices else price
        rows.append((product, "GROCERIES", start + dt.timedelta(days=i), int(s), int(stock), float(p), expiry, 0.0))
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
