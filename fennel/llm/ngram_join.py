"""Similarity join of documents on runs of five words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fennel.llm import minhash
from fennel.llm.common import written

# 21 bands of 6 rows: a pair of similarity 0.8 is found with a chance of 0.998.
RECALL, HASHES = 0.998, 128


def _whole(text: str) -> list[tuple[int, int]]:
    return [(0, len(text))]


def near_duplicates(docs: DataFrame, similarity: float = minhash.SIMILARITY) -> DataFrame:
    """Class and number of links of every row of ``docs`` (``doc_id``, ``text``).

    Two texts are linked when the Jaccard similarity of their word runs is at least
    ``similarity``; classes are what links connect, and equal texts share one. Returns
    ``doc_id``, ``class_id`` (smallest ``doc_id`` of the class), ``n_links`` (different texts
    linked to this one) and ``n_copies`` (rows with exactly this text). Texts without words,
    null ones included, are linked to nothing and each is a class of its own. Rows without
    a ``doc_id`` take part, and never name a class that has another id.
    """
    found = written(minhash.passages(docs, _whole, *minhash.choose_bands(similarity, RECALL, HASHES)), "documents")
    linked = minhash.classes(docs, found, similarity)
    texts = (found.where("size > 0").groupBy("node").agg(F.min("doc_id").alias("first"), F.count("*").alias("n_copies"))
             .join(linked, "node", "left").withColumn("class", F.coalesce("class", "node")))
    texts = written(texts, "texts")
    names = texts.where("n_links > 0").groupBy("class").agg(F.min("first").alias("class_first"))
    # Only texts with a copy or a link need a row here.
    named = texts.where("n_links > 0 or n_copies > 1").join(names, "class", "left").select(
        "node", "n_copies", "n_links", F.coalesce("class_first", "first").alias("class_id"))
    return found.join(named, "node", "left").select(
        "doc_id", F.when(F.col("size") > 0, F.coalesce("class_id", "doc_id")).otherwise(F.col("doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"))


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest ``doc_id``.

    Of rows that share the ``doc_id`` that stays, one stays. Rows without a ``doc_id`` all stay.
    """
    kept = (near_duplicates(docs).groupBy("doc_id").agg(
        F.min((F.col("class_id") == F.col("doc_id")).cast("int")).alias("first"), F.count("*").alias("rows")))
    kept = written(kept.where("first = 1").select("doc_id", "rows"), "kept")
    single = docs.join(kept.where("rows = 1"), "doc_id", "left_semi")
    repeated = docs.join(kept.where("rows > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.unionByName(repeated).unionByName(docs.where(F.col("doc_id").isNull())).select(docs.columns)
