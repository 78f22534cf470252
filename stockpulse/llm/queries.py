"""One function per query over a folder of corpus tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm import (exact_search, filter_audit, html_text, mixing, neighbours, personal_data, pieces, quality, resampling, simhash,
                            toxicity, warc)
from stockpulse.session import new_work_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of words, symbols and repetitions per document, and whether the quality rules keep it."""
    return quality.judge(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint per document and the group of near-duplicates that it belongs to."""
    return simhash.near_duplicates(documents(spark, folder)).withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts by kind, a digest of the known kinds, and all spans."""
    kinds = personal_data.KINDS
    return personal_data.personal_data(documents(spark, folder)).select(
        "doc_id", *[F.size(f"spans_{k}").cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(personal_data.span_list(kinds), 256).alias("base_sha256"),
        personal_data.span_list((*kinds, "labelled")).alias("spans"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mixture of the sources at target weights takes of each document."""
    return mixing.words_taken(documents(spark, folder))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as subword pieces, with a check that decoding restores its text."""
    return pieces.encode_documents(documents(spark, folder), piece_model())


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back: its payload, and the capture that stores it."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    page = "cast(regexp_extract({}, '^urn:page:(-?[0-9]+):', 1) as bigint)"
    return warc.transactions(warc.read_archives(spark, path)).select(
        F.expr(page.format("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.expr(f"if(refers_to is null, null, {page.format('refers_to')})").alias("refers_to"),
        F.size("requests").alias("n_requests"), F.size("metadata").alias("n_metadata"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic. A third of the documents, by a checksum of their number, is held out of training."""
    texts, held = documents(spark, folder), F.expr("crc32(cast(cast(doc_id as string) as binary)) % 3 = 1")
    model = toxicity.train(texts, spark.read.parquet(f"{folder}/labels.parquet").filter(~held))
    return toxicity.score_documents(texts, model).select("doc_id", held.alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    vectors = neighbours.usable(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return neighbours.nearest(vectors, vectors.filter("id % 100 = 0"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract(spark.read.parquet(f"{folder}/pages.parquet"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and score of every document for likeness to the benchmark texts, and the rank of the tenth that is drawn."""
    return resampling.resample(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    vectors = exact_search.quantised(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding")
    return exact_search.top_products(vectors, vectors.filter("id % 50 = 0"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove at each step of every order, per language."""
    return filter_audit.interactions(filter_audit.checked_documents(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")))
