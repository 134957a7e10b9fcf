"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its own features and those of the lines before and after it
say how likely each is, and neighbouring lines tend to agree. Forward-backward gives each
line's marginal probability of being good; their mean, weighted by line length, is the
quality of the document. Labels exist for whole documents only, so in training each line
carries the label of its document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The model is fitted on at most this many labelled documents of each class, leaving out
# those with more lines than that; scoring has no such bounds.
TRAINING_DOCUMENTS, TRAINING_LINES = 2000, 500
STEPS, RATE, PENALTY = 250, 0.2, 1e-5
FEATURES = ("length", "upper", "digit", "stop", "symbol", "word_length", "distinct", "repeat")
CHUNK_CHARACTERS = 4_000_000
LOWER, UPPER, DIGIT, STOP, SYMBOL, OTHER = range(6)


def _class_table() -> np.ndarray:
    table = np.full(0x10000, OTHER, np.uint8)
    for code in range(0x3000):
        c = chr(code)
        table[code] = (LOWER if c.islower() else UPPER if c.isupper() else DIGIT if c.isdigit()
                       else STOP if c in ".,;:?'\"()-" else OTHER if c.isalpha() or c.isspace() else SYMBOL)
    return table


def line_features(texts: list[str], classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, the lines' lengths, and the number of lines of each text."""
    split = [t.split("\n") for t in texts]
    lines = [line for doc in split for line in doc]
    size = np.fromiter(map(len, lines), np.int64, len(lines))
    codes = np.frombuffer(("\n".join(lines) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = classes[np.minimum(codes, 0xFFFF)]
    begin = np.concatenate([[0], np.cumsum(size + 1)[:-1]])
    counts = {k: np.add.reduceat((kinds == k).astype(np.int32), begin) for k in (LOWER, UPPER, DIGIT, STOP, SYMBOL)}
    words = [line.split() for line in lines]
    n = np.fromiter(map(len, words), np.int64, len(lines))
    distinct = np.fromiter((len(set(w)) for w in words), np.int64, len(lines))
    previous = [doc[i - 1] if i else None for doc in split for i in range(len(doc))]
    some = np.maximum(size, 1)
    own = np.stack([np.log1p(size) / 8, counts[UPPER] / np.maximum(counts[UPPER] + counts[LOWER], 1),
                    counts[DIGIT] / some, counts[STOP] / some, 5 * counts[SYMBOL] / some,
                    np.minimum(size / np.maximum(n, 1), 20) / 10, (distinct + 1) / (n + 1),
                    np.fromiter((a == b for a, b in zip(lines, previous)), float, len(lines))], axis=1)
    return own, some, np.fromiter(map(len, split), np.int64, len(split))


def with_neighbours(own: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A constant, the line's features and those of its neighbours in the same document."""
    ends = np.cumsum(counts)
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[ends - counts] = 0
    after[ends - 1] = 0
    edge = np.zeros((len(own), 2))
    edge[ends - counts, 0] = 1
    edge[ends - 1, 1] = 1
    return np.hstack([np.ones((len(own), 1)), own, before, after, edge])


def forward_backward(good: np.ndarray, agree: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of every line being good, and expected counts of each pair of labels.

    ``good`` is the log-odds of each line by itself, ``agree`` the 2 x 2 transition weights,
    ``counts`` the lines of each document. All documents advance one line at a time together.
    """
    order = np.argsort(-counts, kind="stable")
    begin = (np.cumsum(counts) - counts)[order]
    active = np.searchsorted(-counts[order], -np.arange(counts.max()), side="left") if len(counts) else []
    own = np.stack([np.exp(-np.logaddexp(0, good)), np.exp(-np.logaddexp(0, -good))], axis=1)
    step = np.exp(agree - agree.max())
    ahead = np.empty_like(own)
    for t, k in enumerate(active):
        at = begin[:k] + t
        a = own[at] * (ahead[at - 1] @ step if t else 1.0)
        ahead[at] = a / a.sum(axis=1, keepdims=True)
    back = np.ones_like(own)
    pairs = np.zeros((2, 2))
    for t in range(len(active) - 2, -1, -1):
        at = begin[:active[t + 1]] + t
        weight = own[at + 1] * back[at + 1]
        both = ahead[at][:, :, None] * step * weight[:, None, :]
        pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        b = weight @ step.T
        back[at] = b / b.sum(axis=1, keepdims=True)
    joint = ahead * back
    return joint[:, 1] / joint.sum(axis=1), pairs


@dataclass
class LineModel:
    weights: np.ndarray
    agree: np.ndarray

    def score(self, texts: list[str], classes: np.ndarray) -> np.ndarray:
        """Length-weighted mean marginal of each text's lines."""
        own, size, counts = line_features(texts, classes)
        marginal, _ = forward_backward(with_neighbours(own, counts) @ self.weights, self.agree, counts)
        begin = np.cumsum(counts) - counts
        return np.clip(np.add.reduceat(marginal * size, begin) / np.add.reduceat(size, begin), 0, 1)


def fit(features: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> LineModel:
    """Maximise the penalised likelihood of the label chains (expected against seen features)."""
    width = features.shape[1]
    seen = np.repeat(labels.astype(float), counts)
    stays = np.array([((counts - 1) * (labels == y)).sum() for y in (0, 1)], float)
    theta, first, second = np.zeros(width + 4), np.zeros(width + 4), np.zeros(width + 4)
    for t in range(1, STEPS + 1):
        marginal, pairs = forward_backward(features @ theta[:width], theta[width:].reshape(2, 2), counts)
        slope = np.concatenate([features.T @ (seen - marginal), (np.diag(stays) - pairs).ravel()]) / max(len(seen), 1)
        slope -= PENALTY * theta
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        theta = theta + RATE * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.999 ** t)) + 1e-8)
    return LineModel(theta[:width], theta[width:].reshape(2, 2))


def train(docs: DataFrame, labels: DataFrame) -> LineModel:
    """Fit on a bounded, reproducible sample of labelled documents (``doc_id``, ``good``).

    The same number of documents is taken of each class, so the score is not pulled to the
    commoner one. Several labels of one document count as their majority. Without labelled
    documents the model scores every text 0.5.
    """
    one = (labels.where(F.col("doc_id").isNotNull() & F.col("good").isNotNull()).groupBy("doc_id")
           .agg((F.avg(F.col("good").cast("int")) >= 0.5).alias("good")))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = one.where("good").orderBy(*order).limit(TRAINING_DOCUMENTS).unionByName(
        one.where(~F.col("good")).orderBy(*order).limit(TRAINING_DOCUMENTS))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(
        F.length("text") - F.length(F.replace("text", F.lit("\n"))) < TRAINING_LINES)
    # At most 2 * TRAINING_DOCUMENTS ids.
    sample = texts.join(F.broadcast(picked), "doc_id")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classes = _class_table()
        for batch in batches:
            for doc_id, text, good in zip(batch["doc_id"], batch["text"], batch["good"]):
                own, _, _ = line_features([text], classes)
                yield pd.DataFrame({"doc_id": [doc_id], "good": [good], "own": [own.ravel()]})

    rows = sample.mapInPandas(extract, "doc_id long, good boolean, own array<double>").toPandas()
    rows = rows.sort_values("doc_id").drop_duplicates("doc_id")
    if rows.empty:
        return LineModel(np.zeros(3 * len(FEATURES) + 3), np.zeros((2, 2)))
    own = np.concatenate([np.asarray(x).reshape(-1, len(FEATURES)) for x in rows["own"]])
    counts = np.array([len(x) // len(FEATURES) for x in rows["own"]])
    return fit(with_neighbours(own, counts), counts, rows["good"].to_numpy(bool))


def score_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs`` (``doc_id``, ``text``).

    A null text is scored as an empty one, which is a single empty line. Repeated rows get
    equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classes = _class_table()
        for batch in batches:
            texts = batch["text"].fillna("")
            part = (texts.str.len().cumsum() // CHUNK_CHARACTERS).to_numpy()
            for _, chunk in batch.assign(text=texts).groupby(part):
                scores = shared.value.score(chunk["text"].tolist(), classes)
                yield pd.DataFrame({"doc_id": chunk["doc_id"].astype("Int64"), "score": scores,
                                    "predicted": (scores >= 0.5).astype(int)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        score, "doc_id long, score double, predicted int")
