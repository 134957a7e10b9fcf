"""Ranked lexical search: the documents that match each query text best.

Documents are turned into postings once. Every task then works through the query texts term
by term, rarest first, over one block of documents after another. A document gets an
accumulator for its partial score only while the terms still to come could lift a new one
into the best ``k``; after that only documents that have one are looked up in the longer
posting lists. The result is exact: what is skipped can't reach the list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fennel.llm import byte_words
from fennel.llm.common import written

# Query texts are handled together up to so many characters; more of them take another pass.
QUERY_CHARACTERS = 4_000_000
# ASCII letters and digits and everything beyond ASCII make up terms.
_TABLE = byte_words.byte_table(bytes(i for i in range(128) if not chr(i).isalnum()))


def _encoded(texts: pd.Series) -> list[bytes]:
    return [t.encode("utf-8", "surrogatepass") for t in texts.fillna("")]


def _query_blocks(queries: DataFrame) -> Iterator[dict]:
    """Distinct terms of each query id, block by block."""
    block, size = {}, 0
    for row in queries.groupBy("item_id").agg(F.concat_ws("\n", F.collect_list("text")).alias("text")).toLocalIterator():
        block[row["item_id"]] = np.unique(byte_words.words([row["text"].encode("utf-8", "surrogatepass")], _TABLE).hashes)
        size += len(row["text"])
        if size > QUERY_CHARACTERS:
            yield block
            block, size = {}, 0
    if block:
        yield block


def _postings(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``doc_id, n`` (terms in the text), and number and count of each of ``terms`` in it."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, counts, found, times = _encoded(batch["text"]), [], [], []
            for part in byte_words.portions(texts):
                w = byte_words.words(texts[part], _TABLE)
                at = np.minimum(np.searchsorted(terms, w.hashes), len(terms) - 1)
                hit = terms[at] == w.hashes
                doc = np.repeat(np.arange(len(w.counts)), w.counts)[hit]
                pair, tf = np.unique(doc * len(terms) + at[hit], return_counts=True)
                cuts = np.searchsorted(pair, np.arange(1, len(w.counts)) * len(terms))
                counts.append(w.counts)
                found += np.split((pair % len(terms)).astype(np.int32), cuts)
                times += np.split(tf, cuts)
            if counts:
                yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64").array, "n": np.concatenate(counts),
                                    "terms": found, "times": times})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        build, "doc_id long, n long, terms array<int>, times array<long>")


class _Block:
    """Posting lists of one block of documents, with what each posting adds to a score."""

    def __init__(self, rows: pd.DataFrame, weights: np.ndarray, n_docs: int, n_terms: int):
        sizes = rows["terms"].map(len).to_numpy()
        term, tf = np.concatenate(rows["terms"].tolist()), np.concatenate(rows["times"].tolist()).astype(np.int64)
        length = np.array([10 + 90 * n * n_docs // n_terms for n in rows["n"].tolist()], np.int64)
        doc = np.repeat(np.arange(len(rows)), sizes)
        gain = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[doc]))
        order = np.argsort(term, kind="stable")
        self.ids, self.doc, self.gain = rows["doc_id"].to_numpy(np.int64), doc[order], gain[order]
        self.start = np.searchsorted(term[order], np.arange(len(weights) + 1))
        top = np.maximum.reduceat(np.r_[self.gain, 0], self.start[:-1]) if len(weights) else np.zeros(0, np.int64)
        self.bound = np.where(np.diff(self.start) > 0, top, 0)

    def best(self, terms: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the best ``k``, and their scores; ``floor`` is a kth score already known."""
        terms = terms[self.bound[terms] > 0]
        rest = np.cumsum(self.bound[terms][::-1])[::-1]
        partial, open_ = np.zeros(len(self.ids), np.int64), True
        for i, term in enumerate(terms):
            doc, gain = (x[self.start[term]:self.start[term + 1]] for x in (self.doc, self.gain))
            if open_ and i:
                kth = max(floor, np.partition(partial, -k)[-k] if len(partial) >= k else 0)
                if rest[i] < kth:
                    # Those that can't come back to the kth score are given up as well.
                    held, open_ = np.flatnonzero(partial + rest[i] >= kth), False
                    held = held[partial[held] > 0]
            elif open_ and rest[0] < floor:
                return self.ids[:0], partial[:0]
            if open_:
                partial[doc] += gain
            else:
                at = np.minimum(np.searchsorted(doc, held), len(doc) - 1)
                partial[held] += np.where(doc[at] == held, gain[at], 0)
        if open_:
            held = np.flatnonzero(partial)
        return self.ids[held], partial[held]


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search(postings: DataFrame, queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int,
            k: int) -> DataFrame:
    """The best ``k`` documents of each task for each query: ``query, doc_id, score``."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.zeros(0, np.int64),) * 2 for _ in queries]
        for batch in batches:
            if batch.empty:
                continue
            block = _Block(batch, weights, n_docs, n_terms)
            for i, terms in enumerate(queries):
                ids, scores = best[i]
                more = block.best(terms, k, int(scores[-1]) if len(scores) == k else 0)
                best[i] = _first(np.r_[ids, more[0]], np.r_[scores, more[1]], k)
        for i, (ids, scores) in enumerate(best):
            yield pd.DataFrame({"query": i, "doc_id": ids, "score": scores})

    return postings.where("size(terms) > 0 and doc_id is not null").mapInPandas(search, "query int, doc_id long, score long")


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents (``doc_id``, ``text``) for each query (``item_id``, ``text``).

    Terms are runs of ASCII letters and digits and of characters beyond ASCII, A-Z read as a-z.
    A term weighs ``w = floor(1000 ln((2N + 2) / (2 df + 1)))``, and a document scores ``w`` times
    ``10^9 tf div (1000 tf + 8 m)`` for each distinct term of the query, with ``m = 10 + 90 n N div L``
    from its number of terms ``n``. N counts the documents with a term, L all terms in them.

    Returns ``item_id, rank, doc_id, score``: scores above 0, highest first, equal ones by
    ``doc_id``. Queries that share an ``item_id`` are one query. Null and empty texts match
    nothing. Documents without a ``doc_id`` count in N, L and df but are not returned; rows that
    repeat a ``doc_id`` are ranked one by one.
    """
    spark, key = docs.sparkSession, queries.schema["item_id"].dataType
    found = spark.createDataFrame([], f"item_id {key.simpleString()}, doc_id long, score long")
    for block in _query_blocks(queries):
        terms = np.unique(np.concatenate(list(block.values())))
        if not len(terms):
            continue
        postings = written(_postings(docs, terms), "postings")
        n_docs, n_terms = postings.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        df = np.zeros(len(terms), np.int64)
        for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            df[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
        numbers = [np.searchsorted(terms, t) for t in block.values()]
        rarest_first = [t[np.argsort(df[t], kind="stable")] for t in numbers]
        names = spark.createDataFrame(list(enumerate(block)), f"query int, item_id {key.simpleString()}")
        best = _search(postings, rarest_first, weights, n_docs, n_terms, k)
        found = found.unionByName(best.join(F.broadcast(names), "query").select("item_id", "doc_id", "score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
