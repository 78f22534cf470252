"""Shopper questions tagged as they are logged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockpulse.operators.questions import tag_questions
from stockpulse.streaming.batches import exists, start


def read_questions(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path).select("question_id", "asked_at", "text")


def start_question_tags(questions: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Tags appended to a Parquet table, each question once, however late it or its copies arrive.

    Each micro-batch adds the questions whose ids the table does not hold yet.  A batch
    that runs again after a restart therefore adds only what its first run did not store.
    """
    spark = questions.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        tags = tag_questions(batch)
        if exists(spark, out):
            stored = spark.read.schema(tags.schema).parquet(out).select(F.col("question_id").alias("known"))
            tags = tags.join(stored, tags["question_id"].eqNullSafe(stored["known"]), "left_anti")
        tags.write.mode("append").parquet(out)

    return start(questions, write, checkpoint, available_now)
