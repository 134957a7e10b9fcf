"""The recurrent language model: gradients, whole texts in lanes, word frequencies by hand, held-out gain."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from fennel.llm import gated_network as network
from fennel.llm import text_likelihood


def some_documents(seed, n, longest):
    rng = np.random.default_rng(seed)
    return [np.r_[rng.integers(1, network.NUMBERED + 1, rng.integers(0, longest)), 0] for _ in range(n)]


def random_model(seed):
    model = network.new_model(np.arange(network.NUMBERED, 0, -1.0), 500).astype(np.float64)
    return model + np.random.default_rng(seed).normal(0, 0.1, len(model))


def test_gradient():
    """Backpropagation agrees with moving one weight of each kind a little."""
    p = network._views(random_model(1)[:network.WEIGHTS])
    window = next(network.windows(some_documents(2, 5, 12), 3))
    state = np.zeros((network.UNITS, 3))
    grad = network._views(np.zeros(network.WEIGHTS))
    network.gradient(p, window, state, grad)

    def loss():
        return -network.gradient(p, window, state, network._views(np.zeros(network.WEIGHTS)))[1].sum()

    for name, g in grad.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        p[name][at] += 0.01
        above = loss()
        p[name][at] -= 0.02
        assert g[at] == pytest.approx((above - loss()) / 0.02, rel=1e-3)
        p[name][at] += 0.01


def test_whole_documents_in_any_lane():
    """A document's score doesn't depend on its neighbours, and the state lasts over windows."""
    model, documents = random_model(3).astype(np.float32), some_documents(4, 30, 100)
    alone = [network.log_likelihood(model, [d])[0] for d in documents]
    for lanes in (1, 4, 64):
        assert network.log_likelihood(model, documents, lanes) == pytest.approx(alone, rel=1e-4)


def test_probabilities_add_up():
    """After any beginning, all words and the rest share a probability of one."""
    model = random_model(5).astype(np.float32)
    start = np.array([7, 90])
    given = network.log_likelihood(model, [start])[0]
    nexts = network.log_likelihood(model, [np.r_[start, i] for i in range(network.NUMBERED + 1)])
    assert np.exp(nexts - given).sum() == pytest.approx(1, abs=1e-3)


def sentences(seed, n):
    """Made-up texts in which each word tells much about the next."""
    rng, out = random.Random(seed), []
    for _ in range(n):
        word, text = rng.randrange(50), []
        for _ in range(rng.randrange(5, 80)):
            text.append(f"W{word}")
            word = (word * 7 + rng.randrange(3)) % 50
        out.append(" ".join(text))
    return out


def test_learns_what_follows():
    """Held-out texts become far likelier than by word frequencies, which a new model starts from."""
    documents = [np.array([int(w[1:]) + 1 for w in t.split()] + [0]) for t in sentences(8, 6000)]
    model = network.new_model(np.bincount(np.concatenate(documents[1000:])), 0)
    before = network.log_likelihood(model, documents[:1000]).sum()
    for _ in range(3):
        network.learn(model, documents[1000:])
    assert network.log_likelihood(model, documents[:1000]).sum() > 0.6 * before


def test_scores(spark, monkeypatch):
    texts = sentences(6, 1500) + ["", None, "never seen\x0bwords", "w1 " * 30_000, "\x00 \x00", "Ünter Ünter"]
    rows = [(i if i != 3 else None, t, i % 5 == 1) for i, t in enumerate(texts)] + [(7, texts[7], False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(3)
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)) + [None] for _, t, _ in rows]
    counts = Counter(w for words, (_, _, out) in zip(tokens, rows) for w in words if not out)
    total = sum(counts.values())
    want = sorted((i or -1, out, len(words), sum(w in counts for w in words), total,
                   round(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words), 6))
                  for words, (i, _, out) in zip(tokens, rows))
    for common in (2_000_000, 60):  # the second leaves most words to the join
        monkeypatch.setattr(text_likelihood, "COMMON", common)
        found = text_likelihood.score_documents(docs).collect()
        assert sorted((r["doc_id"] or -1, *r[1:5], round(r["base_score"], 6)) for r in found) == want
        unseen = [r for r in found if r["held_out"] and r["n_known"] == r["n_tokens"]]
        assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)
        assert all(math.isfinite(r["score"]) and r["score"] <= 0 for r in found)


def test_nothing_to_learn(spark):
    none = spark.createDataFrame([], "doc_id long, text string, held_out boolean")
    assert text_likelihood.score_documents(none).count() == 0
    held = spark.createDataFrame([(1, "a b", True)], none.schema)
    row = text_likelihood.score_documents(held).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]) == (3, 0, 0, 0.0)
