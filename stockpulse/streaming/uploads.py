"""Stock CSV uploads applied as they land.

Each micro-batch holds newly landed upload files.  The batch's lines are
cleaned, rejected files and lines go to the quarantine, and the product table
version written by the previous batch is upserted into a new version under
this batch id.  A replayed batch rebuilds its own version from the same
predecessor, so no file is applied twice and none is skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockpulse.operators import uploads as UP
from stockpulse.streaming.batches import start


def read_upload_files(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path).select("upload_id", "uploaded_at", "file_name", "headers")


def _versions(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids of the product table versions written so far."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def current_products(spark: SparkSession, out: str, initial: DataFrame, before: int | None = None) -> DataFrame:
    """The latest product table version strictly before batch ``before`` (default: any)."""
    versions = [v for v in _versions(spark, f"{out}/products") if before is None or v < before]
    if not versions:
        return initial.select("product_name", "category", "price", "current_inventory")
    return spark.read.parquet(f"{out}/products/batch_id={versions[-1]}")


def start_upload_merge(files: DataFrame, lines: Callable[[], DataFrame], products: DataFrame, out: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Apply upload files as they land; ``lines`` opens the line table anew for each batch, with what has landed since."""
    spark = files.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch_files = batch.select("upload_id", "uploaded_at", "file_name", "headers")
        batch_lines = lines().join(batch_files.select("upload_id"), "upload_id", "left_semi")
        clean = UP.clean_upload_lines(UP.normalize_upload_columns(batch_files, batch_lines))
        clean.write.mode("overwrite").parquet(f"{out}/clean/batch_id={batch_id}")
        clean = spark.read.parquet(f"{out}/clean/batch_id={batch_id}")
        accepted = UP.accepted_lines(clean)
        prev = current_products(spark, out, products, before=batch_id)
        UP.upload_rejects(batch_files, clean).write.mode("overwrite").parquet(f"{out}/rejects/batch_id={batch_id}")
        UP.stock_adjustments(prev, accepted).write.mode("overwrite").parquet(f"{out}/adjustments/batch_id={batch_id}")
        UP.upsert_products(prev, accepted).write.mode("overwrite").parquet(f"{out}/products/batch_id={batch_id}")

    return start(files, apply, checkpoint, available_now)
