"""Find passages that repeat, exactly or nearly, within and across documents.

A repeated passage rarely begins and ends with a line, so the words themselves decide where
texts are cut: between two words whose hash is smaller than those of the pairs around it. Two
texts that share a passage are then cut alike inside it, whatever stands before and after, and
neighbouring pieces that repeat make up the passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fennel.llm import minhash
from fennel.llm.common import written

# 3 bands of 2 rows: a pair of similarity 0.8 is found with a chance of 0.95. Repeated passages
# hold several pieces, so few hashes will do for the many pieces there are.
RECALL, HASHES = 0.95, 6
# Shorter passages are headings and set phrases, which different texts share by right.
LEAST_WORDS = 20
# A cut has the smallest hash among so many word pairs on each side, so pieces have some 13 words,
# and at least one more than this.
NEIGHBOURS = 6


def piece_spans(text: str) -> list[tuple[int, int]]:
    """Start and end (code points) of the pieces between cuts; texts under ``LEAST_WORDS`` words have none."""
    hashes, begin, end = minhash.placed_words([text])
    n = len(hashes)
    if n < LEAST_WORDS:
        return []
    pair = hashes[:-1] * np.uint64(3) + hashes[1:]
    padded = np.pad(pair, NEIGHBOURS, constant_values=np.iinfo(np.uint64).max)
    around = padded[:n + NEIGHBOURS]
    for i in range(1, NEIGHBOURS):
        around = np.minimum(around, padded[i:n + NEIGHBOURS + i])
    # Of equal hashes the first counts, so a word repeated over and over makes no cuts.
    least = (pair < around[:n - 1]) & (pair <= around[NEIGHBOURS + 1:])
    cuts = np.r_[0, np.flatnonzero(least) + 1, n]
    return list(zip(begin[cuts[:-1]].tolist(), end[cuts[1:] - 1].tolist()))


def repeated_pieces(docs: DataFrame, similarity: float = minhash.SIMILARITY) -> DataFrame:
    """Every piece of a repeating class: ``doc_id, start, end, n_words, class_doc_id, removed``.

    Pieces of at least ``similarity`` are linked and connected links form a class. Its first
    piece, by ``doc_id`` and place, stays; the others are ``removed``. Rows without a ``doc_id`` are left out.
    """
    found = written(minhash.passages(docs, piece_spans, *minhash.choose_bands(similarity, RECALL, HASHES))
                    .where("doc_id is not null"), "pieces")
    linked = minhash.classes(docs, found, similarity).select("node", "class")
    # One shuffle brings equal pieces together, whatever their number; few pieces repeat, and only those are kept.
    same = Window.partitionBy("node")
    repeated = written(found.select("node", "doc_id", "start", "end", "size").repartition("node").select(
        "*", F.min(F.struct("doc_id", "start")).over(same).alias("first"), F.count("*").over(same).alias("n"))
        .join(linked, "node", "left").where("n > 1 or class is not null")
        .withColumn("class", F.coalesce("class", "node")), "repeated")
    heads = written(repeated.groupBy("class").agg(F.min("first").alias("head")), "heads")
    return repeated.join(minhash.bounded_broadcast(heads, minhash.BROADCAST_ROWS), "class").select(
        "doc_id", "start", "end", (F.col("size") + minhash.SHINGLE_WORDS - 1).alias("n_words"),
        F.col("head.doc_id").alias("class_doc_id"), (F.struct("doc_id", "start") != F.col("head")).alias("removed"))


def _runs(parts: list[dict]) -> list[list[dict]]:
    """Neighbouring repeated pieces with at least ``LEAST_WORDS`` words together."""
    runs: list[list[dict]] = []
    for part in sorted(parts, key=lambda p: p["start"]):
        # A piece in between would take up more room than this.
        if runs and part["start"] - runs[-1][-1]["end"] < 2 * NEIGHBOURS:
            runs[-1].append(part)
        else:
            runs.append([part])
    return [r for r in runs if sum(p["n_words"] for p in r) >= LEAST_WORDS]


def removals(docs: DataFrame) -> DataFrame:
    """One row per document that loses or shares a passage of at least ``LEAST_WORDS`` words.

    ``doc_id, n_removed, n_chars_removed, removed`` (sorted spans) and ``kept_for`` (the documents
    that keep the passages this one loses). Documents that share no passage, null and empty texts, and
    rows without a ``doc_id`` have no row here; repeated rows of one ``doc_id`` are taken together.
    """
    def join_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, parts in zip(batch["doc_id"], batch["parts"]):
                runs, spans, kept_for = _runs(list(parts)), [], set()
                for run in runs:
                    lost = [p for p in run if p["removed"]]
                    kept_for |= {p["class_doc_id"] for p in lost}
                    for i, part in enumerate(lost):
                        if i and part["start"] - spans[-1]["end"] < 2 * NEIGHBOURS:
                            spans[-1]["end"] = max(spans[-1]["end"], part["end"])
                        else:
                            spans.append({"start": part["start"], "end": part["end"]})
                if runs:
                    out.append((doc_id, len(spans), sum(s["end"] - s["start"] for s in spans), spans, sorted(kept_for)))
            if out:
                yield pd.DataFrame(out, columns=["doc_id", "n_removed", "n_chars_removed", "removed", "kept_for"])

    return repeated_pieces(docs).groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end", "n_words", "class_doc_id", "removed")).alias("parts")).mapInPandas(
        join_pieces, "doc_id long, n_removed long, n_chars_removed long, removed array<struct<start: long, end: long>>, "
                     "kept_for array<long>")
