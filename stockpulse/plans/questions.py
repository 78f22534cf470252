"""Question-log jobs over a store folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.operators import answers as AN
from stockpulse.operators import features as FT
from stockpulse.operators import questions as QS
from stockpulse.operators import scenarios as SC
from stockpulse.plans import analytics as A
from stockpulse.session import new_work_dir, written
from stockpulse.sources.tables import StoreTables


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    """Distinct analysable product names (linking needs no numbering)."""
    return A.history(spark, root).select("product").distinct()


def _stage(df: DataFrame) -> DataFrame:
    """Store the term index once in the work folder."""
    return written(df, "term_index")


def tag_questions(spark: SparkSession, root: str) -> DataFrame:
    """Intent and mentioned price change of every logged question."""
    return QS.tag_questions(StoreTables(spark, root).shopper_questions)


def link_products(spark: SparkSession, root: str) -> DataFrame:
    """The catalog product each question mentions, if any (full name before name word)."""
    return QS.link_products(StoreTables(spark, root).shopper_questions, _catalog(spark, root), stage=_stage)


def enriched_questions(spark: SparkSession, root: str) -> DataFrame:
    """Tags, linked product and that product's risk level per question.

    The decision listing is stored once; its products are the catalog the
    questions link to, so the history pipeline runs a single time.
    """
    q = StoreTables(spark, root).shopper_questions
    summary = written(A.summary_full(spark, root), "product_summary")
    catalog = summary.select("product")
    return QS.question_enrichment(QS.tag_questions(q), QS.link_products(q, catalog, stage=_stage), summary)


def run_question_enrichment(spark: SparkSession, root: str, out: str) -> str:
    """Write the enriched question table."""
    enriched_questions(spark, root).write.mode("overwrite").parquet(out)
    return out


def question_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Write the enriched question table and return it."""
    return spark.read.parquet(run_question_enrichment(spark, root, new_work_dir(spark, "question_enrichment")))


def question_topics(spark: SparkSession, root: str) -> DataFrame:
    """Question counts per intent and linked product, with the product's risk level."""
    return QS.question_topics(enriched_questions(spark, root))


def answer_questions(spark: SparkSession, root: str) -> DataFrame:
    """A reply to every logged question with the present figures of the product it is about."""
    q = StoreTables(spark, root).shopper_questions
    known = written(A.decided(spark, root), "decided_products")
    links = QS.link_products(q, known.select("product"), stage=_stage)
    return AN.answer_questions(q, links, A.summary(known, None), FT.forecast_totals(known), SC.scenario_baseline(known))
