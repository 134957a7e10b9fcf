"""Find benchmark passages in documents by spaced seeds, tolerating substituted words.

A seed is the hash of the words that a fixed mask picks from a few in a row. Words under
the mask's gaps may differ, so a passage with replaced words still has matching seeds.
Seeds of all word positions of the documents are joined with those of the benchmark; each
hit aligns a document with an item, and the words around it are compared one by one. The
masks together miss no passage that this comparison would accept.

Only DataFrame functions are used: the seeds never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fennel.llm.common import written
from fennel.operators.relational import bounded_broadcast

# An overlap counts when, of this many words in a row, at least this share agrees.
OVERLAP_WORDS, AGREEING = 13, 0.75
# Items with fewer words than this must agree in all of them.
TOLERANT_WORDS = 8
# Word offsets that each mask looks at. Wherever 3 of 13 words are replaced, one of these still fits.
MASKS = ((0, 1, 2, 4, 5), (0, 1, 4, 6, 7), (0, 1, 2, 3, 4), (0, 1, 2, 3, 7))
# The same for items of fewer than 13 words, where a quarter may be replaced.
SHORT_MASKS = ((0, 1, 2), (0, 1, 3, 4))
LEAST_WORDS = 3
BROADCAST_ROWS = 1_000_000


def _words(text: Column) -> Column:
    """Hashes of the lower-cased words of a text."""
    return F.transform(F.split(F.btrim(F.lower(text), F.lit(" \t\n\x0b\f\r")), r"\s+"), lambda w: F.xxhash64(w))


def seeds(texts: DataFrame, *ids: str, masks: tuple[tuple[int, ...], ...] = MASKS + SHORT_MASKS) -> DataFrame:
    """``ids, at, seed``: one seed per mask for each position where the mask fits.

    Positions become rows before they are hashed, so that seeds are computed in generated
    code and, on their way to a broadcast join, never stored.
    """
    last = F.size("words") - LEAST_WORDS
    at = texts.select(*ids, _words(F.col("text")).alias("words")).where(last >= 0).select(
        *ids, "words", F.explode(F.sequence(F.lit(0), last)).alias("at"))
    return at.select(*ids, "at", F.explode(F.array(*[
        F.when(F.col("at") + mask[-1] < F.size("words"),
               F.xxhash64(F.lit(str(mask)), *[F.get("words", F.col("at") + k) for k in mask]))
        for mask in masks])).alias("seed")).where("seed is not null")


def _agreement(text: Column, item: Column, shift: Column) -> Column:
    """Most agreeing words in any stretch of ``OVERLAP_WORDS`` of the aligned words.

    An item shorter than that is compared as a whole.
    """
    same = F.transform(item, lambda w, i: F.coalesce(
        (F.when(i + shift >= 0, F.get(text, i + shift)) == w).cast("int"), F.lit(0)))
    width = F.least(F.size(item), F.lit(OVERLAP_WORDS))
    stretches = F.transform(F.sequence(F.lit(1), F.size(item) - width + 1), lambda i: F.aggregate(
        F.slice(same, i, width), F.lit(0), lambda total, x: total + x))
    return F.array_max(stretches) / width


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and the benchmark items they contain.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``. Returns
    ``doc_id, text_hash, item_id, agreement``: the hash tells apart rows that share a
    ``doc_id``, and equal rows give one pair. Items of three to seven words are found word for
    word only. Null or empty texts, and items of one or two words, which any text may hold by
    chance, are in no pair.
    """
    short = F.size(_words(F.col("text"))) < OVERLAP_WORDS
    known = seeds(benchmark.where(~short), "item_id", masks=MASKS).unionByName(
        seeds(benchmark.where(short), "item_id", masks=SHORT_MASKS))
    known = written(known.select("item_id", F.col("at").alias("item_at"), "seed").distinct(), "seeds")
    identity = [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]
    hits = (seeds(docs.select(*identity, "text"), "doc_id", "text_hash").join(bounded_broadcast(known, BROADCAST_ROWS), "seed")
            .select("doc_id", "text_hash", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    hits = written(hits, "hits")
    wanted = bounded_broadcast(written(hits.select("text_hash").distinct(), "hit_texts"), BROADCAST_ROWS)
    texts = (docs.select(*identity, "text").join(wanted, "text_hash", "left_semi")
             .select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), _words("text").alias("words")))
    items = benchmark.select(F.col("item_id").alias("item"), _words("text").alias("item_words"))
    pairs = (hits.join(texts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
             .join(items, F.col("item_id") == F.col("item")))
    agreement = _agreement(F.col("words"), F.col("item_words"), F.col("shift"))
    needed = F.when(F.size("item_words") < TOLERANT_WORDS, 1.0).otherwise(AGREEING)
    return (pairs.select("doc_id", "text_hash", "item_id", agreement.alias("agreement"), needed.alias("needed"))
            .where("agreement >= needed")
            .groupBy("doc_id", "text_hash", "item_id").agg(F.max("agreement").alias("agreement")))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    found = contaminated(docs, benchmark).select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).distinct()
    found = bounded_broadcast(written(found, "contaminated"), BROADCAST_ROWS)
    return docs.join(found, F.xxhash64(docs["text"]).eqNullSafe(found["hash"])
                     & docs["doc_id"].eqNullSafe(found["id"]), "left_anti")
