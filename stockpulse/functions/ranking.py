"""Global ordering without funnelling rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.session import written


def global_positions(df: DataFrame, key: str, out: str = "position", partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in ascending ``key`` order (ties broken arbitrarily).

    Rows are range-partitioned on ``key``, stored, and numbered within each partition;
    each partition's offset is the row count of the partitions before it.
    Only the per-partition counts (one row per partition) are combined in a
    single place, so the numbering scales with the cluster, not with one task.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The ranges come from a sample, so rows and offsets have to read one stored partitioning.
    ranged = written(df.repartitionByRange(n, F.col(key)).withColumn("_pid", F.spark_partition_id()), "ranges")
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(key)))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    cols = [c for c in df.columns]
    return local.join(F.broadcast(offsets), "_pid").select(
        *cols, (F.col("_off") + F.col("_local")).cast("long").alias(out)
    )
