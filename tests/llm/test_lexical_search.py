"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

from fennel.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, queries, k):
    """All scores from the formula, in whole numbers."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // max(n_terms, 1)
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                                * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t]), doc_id))
        out += [(item, r + 1, d, -s) for r, (s, d) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])]
    return out


def made_up(seed, n_docs, longest):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["É", "日本", "Über", "2024"]
    weights = [1 / (i + 1) for i in range(len(words))]

    def text(n):
        return rng.choice(" ,-\n").join(rng.choices(words, weights, k=n))

    docs = [(i, text(rng.randint(0, longest))) for i in range(n_docs)]
    return docs + [(n_docs + i, docs[3][1]) for i in range(15)], [(i, text(rng.randint(1, 30))) for i in range(40)]


def test_every_document_scored(spark):
    docs, queries = made_up(5, 900, 60)
    docs += [(2000, None), (2001, ""), (2002, "w1 " * 50_000), (2003, "...")]
    queries += [(100, None), (101, "nowhere-found"), (102, "w0"), (103, "W0 w0 w1")]
    frame = spark.createDataFrame([(i, t, "other") for i, t in docs], "doc_id long, text string, item_id string").repartition(5)
    for k in (1, 10):
        found = lexical_search.top_documents(frame, spark.createDataFrame(queries, "item_id long, text string"), k)
        assert sorted(map(tuple, found.collect())) == sorted(expected(docs, queries, k))


def test_queries_in_blocks(spark, monkeypatch):
    docs, queries = made_up(6, 100, 30)
    monkeypatch.setattr(lexical_search, "QUERY_CHARACTERS", 2000)
    found = lexical_search.top_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                         spark.createDataFrame(queries, "item_id long, text string"), 3)
    assert sorted(map(tuple, found.collect())) == sorted(expected(docs, queries, 3))


def test_few_accumulators():
    """Once the best documents are known, a common term makes no new accumulators."""
    import numpy as np
    import pandas as pd
    rows = pd.DataFrame({"doc_id": range(1000), "n": 10, "terms": [np.array([0, 1] if i < 5 else [1]) for i in range(1000)],
                         "times": [np.array([1, 1] if i < 5 else [1]) for i in range(1000)]})
    block = lexical_search._Block(rows, np.array([5000, 10]), 1000, 10_000)
    ids, _ = block.best(np.array([0, 1]), 5, 0)
    assert sorted(ids) == [0, 1, 2, 3, 4]


def test_empty_tables(spark):
    docs, queries = (spark.createDataFrame([], f"{c} long, text string") for c in ("doc_id", "item_id"))
    assert lexical_search.top_documents(docs, queries).count() == 0
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.top_documents(docs, some).count() == 0
    missing = spark.createDataFrame([(None, "a b"), (7, "a c"), (7, "a")], "doc_id long, text string")
    assert {r["doc_id"] for r in lexical_search.top_documents(missing, some).collect()} == {7}
