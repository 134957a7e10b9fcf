"""The corpus operators applied to the tables of one folder.

Every job takes a session and the folder that holds ``documents``, ``labels``, ``pages`` and
``benchmark`` as Parquet, and works on the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fennel.llm import (decontaminate, language_rules, lexical_search, line_dedup, line_quality, ngram_join, packing,
                        paragraph_dedup, repeated_bytes, secret_scan, text_likelihood, url_reputation)
from fennel.llm.common import table


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class, links and copies of every document."""
    return ngram_join.near_duplicates(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the documents is never learned from.

    ``doc_id, held_out, score, predicted``. Documents are held out by the CRC-32 of their id.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", (F.col("quality") == 1).alias("good"))
    scored = line_quality.score_documents(docs, line_quality.train(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credential spans of every document."""
    return secret_scan.scan(table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page address.

    The number at the end of an address names the document that the page shows, whose quality
    label is the page's outcome.
    """
    pages = table(spark, folder, "pages")
    _, path = url_reputation.split_url(F.col("url"))
    shown = pages.select("url", F.regexp_extract(path, r"/(\d+)(?:\.html|/)?$", 1).try_cast("long").alias("doc_id"))
    outcomes = shown.join(table(spark, folder, "labels"), "doc_id").select("url", (F.col("quality") == 1).alias("good"))
    return url_reputation.judge_pages(pages, outcomes)


def repeated_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share paragraphs, and the spans each of them loses."""
    return paragraph_dedup.removals(table(spark, folder, "documents"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return language_rules.judge(table(spark, folder, "documents"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of agreeing words."""
    return decontaminate.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated strings of 100 bytes take from every document."""
    return repeated_bytes.remove_repeats(table(spark, folder, "documents")).drop("kept_text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences."""
    return packing.pack(table(spark, folder, "documents"))


def documents_with_unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that an earlier document or line already has."""
    return line_dedup.deduplicate_lines(table(spark, folder, "documents"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.top_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; a fifth of the documents is never learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    return text_likelihood.score_documents(table(spark, folder, "documents").withColumn("held_out", held_out))
