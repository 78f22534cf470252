"""What stream jobs share: batches that count once, and tables a batch can read in small parts.

A stream runs for years, so no batch may read all that earlier ones have written:

* ``start`` marks each finished batch beside the checkpoint, so a batch that runs again after a
  crash changes nothing, and readers see whole batches only;
* ``add_run`` stores a batch's rows as a run of its own and merges every ``FAN`` runs into one, so
  all that ``n`` batches have written lies in at most ``FAN - 1`` runs per power of ``FAN`` up to ``n``;
* ``keep_by_product`` and merged runs are divided into ``PARTS`` folders by product, and a batch
  reads only the folders of the products it touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

FAN = 8
PARTS = 64


def _path(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, folder: str) -> bool:
    fs, path = _path(spark, folder)
    return fs.exists(path)


def _marks(checkpoint: str) -> str:
    return checkpoint.rstrip("/") + "_finished"


def committed_batch(spark: SparkSession, checkpoint: str) -> int:
    """The last micro-batch that the stream with this checkpoint has finished (-1 when none)."""
    fs, path = _path(spark, _marks(checkpoint))
    return max((int(s.getPath().getName()) for s in fs.listStatus(path)), default=-1) if fs.exists(path) else -1


def committed_rows(spark: SparkSession, path: str, checkpoint: str) -> DataFrame:
    """Rows of a table with ``batch_id`` folders that finished batches have written."""
    return spark.read.parquet(path).where(F.col("batch_id") <= committed_batch(spark, checkpoint))


def start(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
          available_now: bool = True, mode: str = "append") -> StreamingQuery:
    """Run ``fn(batch, batch_id)`` on every micro-batch, and mark the batch as its last step."""
    spark = df.sparkSession

    def once(batch: DataFrame, batch_id: int) -> None:
        fs, mark = _path(spark, f"{_marks(checkpoint)}/{batch_id}")
        if fs.exists(mark):
            # Its results are stored; only the stream's own state still needs the rows.
            batch.write.format("noop").mode("overwrite").save()
            return
        fn(batch, batch_id)
        fs.create(mark, True).close()

    w = df.writeStream.outputMode(mode).foreachBatch(once).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# ------------------------------------------------------------ parts by product

def part_of(name: str) -> Column:
    return F.pmod(F.hash(name), F.lit(PARTS))


def parts_of(touched: DataFrame, name: str = "product_name") -> list[int]:
    """The parts, at most ``PARTS``, that hold the products of ``touched``."""
    return [r[0] for r in touched.select(part_of(name)).distinct().collect()]


def _write_parts(rows: DataFrame, path: str, name: str) -> None:
    # Ranges keep files even in size, however unequal the parts are.
    rows.repartitionByRange("part", name).write.mode("overwrite").partitionBy("part").parquet(path)


def keep_by_product(df: DataFrame, path: str, name: str = "product_name") -> Callable[[DataFrame], DataFrame]:
    """Store ``df`` by product; the function returned reads the rows of the products in a given table."""
    placed = df.withColumn("part", part_of(name))
    _write_parts(placed, path, name)
    stored = df.sparkSession.read.schema(placed.schema).parquet(path)

    def rows_of(touched: DataFrame) -> DataFrame:
        near = stored.where(F.col("part").isin(parts_of(touched))).drop("part")
        return near.join(touched.select(F.col("product_name").alias(name)), name, "left_semi")

    return rows_of


# ------------------------------------------------------------ runs

def runs_upto(batch_id: int) -> list[tuple[int, int]]:
    """The runs (level, number) that together hold batches 0 to ``batch_id``, each batch once."""
    runs, level, left = [], 0, batch_id + 1
    while left:
        runs += [(level, left - 1 - i) for i in range(left % FAN)]
        level, left = level + 1, left // FAN
    return runs


def read_runs(spark: SparkSession, folder: str, runs: list[tuple[int, int]], schema: str, key: list[str],
              parts: list[int] | None = None) -> DataFrame:
    """The newest row of each ``key`` (with its ``batch``) in the given runs."""
    found = spark.createDataFrame([], f"{schema}, batch long, part int")
    for merged in (False, True):
        paths = [f"{folder}/level={level}/run={run}" for level, run in runs if (level > 0) == merged]
        if paths:
            rows = spark.read.schema(f"{schema}, batch long, part int").option("basePath", folder).parquet(*paths)
            found = found.unionByName(rows.select(found.columns))
    if parts is not None:
        found = found.where(F.col("part").isin(parts))
    values = [c for c in found.columns if c not in key]
    newest = found.groupBy(*key).agg(F.max_by(F.struct(*values), "batch").alias("r"))
    return newest.select(*key, *[F.col(f"r.{c}").alias(c) for c in values])


def add_run(rows: DataFrame, folder: str, batch_id: int, schema: str, key: list[str]) -> None:
    """Store the rows of a batch, the first of ``key`` naming the product; every batch has to add a run, if an empty one."""
    stamped = rows.withColumns({"batch": F.lit(batch_id).cast("long"), "part": part_of(key[0])})
    stamped.write.mode("overwrite").parquet(f"{folder}/level=0/run={batch_id}")
    level, run = 0, batch_id
    while run % FAN == FAN - 1:
        merged = read_runs(rows.sparkSession, folder, [(level, run - i) for i in range(FAN)], schema, key)
        level, run = level + 1, run // FAN
        _write_parts(merged, f"{folder}/level={level}/run={run}", key[0])
