"""Find credentials in texts: fixed patterns, and random-looking strings that no pattern names.

Two first-order Markov models over characters are trained from labelled samples: one of
random strings, one of ordinary identifiers and words. A long string of key characters is
reported when its log-likelihood ratio under the two models exceeds a bound. The counts
behind the models cover all samples; what leaves the tasks is one number per pair of
characters.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
OUTSIDE = len(KEY_CHARACTERS)  # start or end of a string
SIDE = OUTSIDE + 1
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ORDINARY = re.compile(r"[A-Za-z0-9+/_-]{6,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
SHORTEST_ASSIGNED = 6
# Log-likelihood ratio (nats) a string needs: random strings are taken to be a million
# times rarer than ordinary ones.
LEAST_RATIO = float(np.log(1e6))
_CODES = np.full(256, OUTSIDE, np.int64)
_CODES[np.frombuffer(KEY_CHARACTERS.encode(), np.uint8)] = np.arange(OUTSIDE)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of each pattern's matches, in code points, sorted."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= SHORTEST_ASSIGNED]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def _pairs(strings: list[str]) -> np.ndarray:
    """How often each character follows another, as a flat table."""
    codes = _CODES[np.frombuffer((" " + " ".join(strings) + " ").encode("latin-1", "replace"), np.uint8)]
    return np.bincount(codes[:-1] * SIDE + codes[1:], minlength=SIDE * SIDE)


def character_pairs(samples: DataFrame) -> DataFrame:
    """``random, pair, n`` summed over labelled ``samples`` (``text``, ``random`` boolean)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, part in batch.dropna().groupby("random"):
                n = _pairs(part["text"].tolist())
                at = np.flatnonzero(n)
                yield pd.DataFrame({"random": bool(label), "pair": at, "n": n[at]})

    return (samples.select("text", "random").mapInPandas(count, "random boolean, pair int, n long")
            .groupBy("random", "pair").agg(F.sum("n").alias("n")))


def corpus_pairs(docs: DataFrame) -> DataFrame:
    """Character pairs with labels taken from the corpus itself.

    What a credential pattern matches is labelled random; every other run of key characters
    is labelled ordinary. Counted in place, so that no sample leaves its task.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, SIDE * SIDE), np.int64)
        for batch in batches:
            ordinary, random = [], []
            for text in batch["text"].dropna():
                at = 0
                for start, _, end in pattern_spans(text):
                    ordinary += ORDINARY.findall(text, at, max(at, start))
                    random += HEX.findall(text, start, end) or ORDINARY.findall(text, start, end)[-1:]
                    at = max(at, end)
                ordinary += ORDINARY.findall(text, at)
            totals += np.stack([_pairs(ordinary), _pairs(random)])
        for label, n in enumerate(totals):
            at = np.flatnonzero(n)
            yield pd.DataFrame({"random": bool(label), "pair": at, "n": n[at]})

    return (docs.select("text").mapInPandas(count, "random boolean, pair int, n long")
            .groupBy("random", "pair").agg(F.sum("n").alias("n")))


def log_ratios(pairs: DataFrame) -> np.ndarray:
    """log P(next | character, random) - log P(next | character, ordinary) for each pair.

    Half of the random model is the learned table, half a draw from all key characters, so
    that keys of an alphabet no sample shows are still recognised. The table has at most
    one row per label and character pair. Without samples every ratio is near 0.
    """
    counts = np.zeros((2, SIDE, SIDE))
    for r in pairs.collect():
        counts[int(r["random"]), r["pair"] // SIDE, r["pair"] % SIDE] = r["n"]
    # After a rare character the next one is judged by how common it is anywhere.
    single = counts.sum(axis=1, keepdims=True) + 1.0
    single /= single.sum(axis=2, keepdims=True)
    chance = (counts + SIDE * single) / (counts.sum(axis=2, keepdims=True) + SIDE)
    return np.log(0.5 * chance[1] + 0.5 / SIDE) - np.log(chance[0])


def likelihood_ratio(text: str, ratios: np.ndarray) -> float:
    codes = _CODES[np.frombuffer(text.encode("latin-1", "replace"), np.uint8)]
    return float(ratios[codes[:-1], codes[1:]].sum())


def _digest(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan(docs: DataFrame, pairs: DataFrame | None = None, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Spans of credentials in every text of ``docs`` (``doc_id``, ``text``).

    ``pairs`` are the character pairs of labelled samples, by default those of ``docs``. A null
    text counts as empty and has no spans; repeated rows are each scanned. Random strings
    are reported only where no pattern matched already. Returns ``doc_id, n_assign,
    n_access, n_hex, n_random, base_sha256`` (hash of the patterns' spans) and ``spans``.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(corpus_pairs(docs) if pairs is None else pairs))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = ratios.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = text or ""
                base = pattern_spans(text)
                starts = sorted(s for s, _, _ in base)
                reach = list(accumulate((e for _, _, e in sorted(base)), max))
                extra = [(m.start(), 3, m.end()) for m in CANDIDATE.finditer(text)
                         if likelihood_ratio(m[0], table) >= least_ratio
                         and not ((i := bisect_left(starts, m.end())) and reach[i - 1] > m.start())]
                n = [sum(k == kind for _, k, _ in base) for kind in range(3)]
                rows.append((doc_id, *n, hashlib.sha256(_digest(base).encode()).hexdigest(),
                             _digest(sorted(base + extra)), len(extra)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans",
                                              "n_random"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        find, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_random long")
