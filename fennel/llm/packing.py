"""Pack tokenised documents into fixed-length training sequences.

Documents are tokenised where they lie and cut into pieces of at most one sequence. Only
the number of pieces of each length travels to the driver: at most ``length`` numbers,
whatever the size of the corpus. There a packing plan is made. Sums of one, two and three
available lengths are looked up for the exact complement of each long piece, and as many
such combinations are taken as their lengths allow; what is left is packed best-fit. The
plan says which running numbers of each length go to which sequences, so every task then
places its own pieces without seeing any others.
"""

from __future__ import annotations

import base64
import math
import os
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fennel.llm.common import written

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = (0).to_bytes(4, "little")
# Pre-tokeniser of the byte-level vocabulary, as its rank file prescribes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The vocabulary's one added token, which is read whole wherever it stands in a text.
ADDED_TOKEN, ADDED_ID = "<|endoftext|>", (50256).to_bytes(4, "little")
CACHED_WORDS = 300_000


class WordTokens(dict):
    """Token ids (little-endian bytes) of space-separated words, remembered by word.

    A single space between two other characters always starts a new pre-token, so words
    can be tokenised on their own and their ids joined.
    """

    _beside_space = re.compile(r" \s|\s ")
    _lone_space = re.compile(r"(?<=\S)(?= \S)")

    def __init__(self, ranks: str):
        import tiktoken
        pairs = (line.split() for line in ranks.encode().splitlines())
        self._encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, special_tokens={},
                                           mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs})

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self._encoding.encode_ordinary(word), "<u4").tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return ADDED_ID.join([self._plain(part) for part in text.split(ADDED_TOKEN)])

    def _plain(self, text: str) -> bytes:
        if self._beside_space.search(text) or text[:1] == " " or text[-1:] == " ":
            return b"".join([self[w] for w in self._lone_space.split(text)])
        first, *rest = text.split(" ")
        return self[first] + b"".join([self[" " + w] for w in rest]) if text else b""


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """The vocabulary's rank file from ``folder`` (by default the folder in TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="ascii") as f:
        return f.read()


def cut_pieces(docs: DataFrame, ranks: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row per piece, numbered within its task and length (``block``, ``nth``)."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordTokens(shared.value)
        block, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = words.encode(text or "") + END_OF_DOCUMENT
                n = len(ids) // 4
                start, end = 0, n - (math.ceil(n / length) - 1) * length
                piece = 0
                while start < n:
                    size = end - start
                    rows.append((doc_id, piece, start, size, zlib.crc32(ids[4 * start:4 * end]), block, seen[size]))
                    seen[size] += 1
                    start, end, piece = end, end + length, piece + 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "block", "nth"]) \
                .astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, block int, nth long")


@dataclass
class Recipe:
    """``count`` sequences that each hold ``parts``: (length, how many of it)."""
    count: int
    parts: list[tuple[int, int]]


def _complement(gap: int, left: np.ndarray) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to ``gap`` exactly."""
    if gap < len(left) and left[gap] > 0:
        return (gap,)
    low = np.arange(1, gap)
    have = left > 0

    def pair(total: int, taken: int = 0) -> tuple[int, int] | None:
        a = np.arange(1, total // 2 + 1)
        b = total - a
        ok = have[a] & have[b] & ((a != b) | (left[a] > 1))
        if taken:
            ok &= (left[a] > (a == taken)) & (left[b] > (b == taken)) \
                & (left[a] >= 1 + (a == b).astype(int) + (a == taken))
        hit = np.flatnonzero(ok)
        return (int(b[hit[0]]), int(a[hit[0]])) if len(hit) else None

    if found := pair(gap):
        return found
    for first in low[have[low]][::-1]:
        if first * 3 < gap:
            break
        if gap - first >= 2 and (rest := pair(gap - int(first), int(first))):
            return (int(first), *rest)
    return None


def plan(available: dict[int, int], length: int = SEQUENCE_LENGTH) -> list[Recipe]:
    """Recipes that use every available piece once: exact complements first, then best fit."""
    left = np.zeros(length + 1, np.int64)
    for size, n in available.items():
        left[size] = n
    recipes: list[Recipe] = []
    residue: Counter[int] = Counter()
    for size in range(length, 0, -1):
        while left[size] > 0:
            if size == length:
                recipes.append(Recipe(int(left[size]), [(size, 1)]))
                left[size] = 0
                break
            left[size] -= 1
            others = _complement(length - size, left)
            left[size] += 1
            if others is None:
                residue[size] = int(left[size])
                left[size] = 0
                break
            parts = Counter((size, *others))
            count = min(int(left[s]) // k for s, k in parts.items())
            for s, k in parts.items():
                left[s] -= k * count
            recipes.append(Recipe(count, sorted(parts.items(), reverse=True)))
    # Best fit, for all pieces of a length at once: bins that look alike move together.
    bins: dict[int, list[Recipe]] = defaultdict(list)
    for size in sorted(residue, reverse=True):
        n = residue[size]
        while n:
            gap = min((g for g, b in bins.items() if g >= size and b), default=None)
            if gap is None:
                each = min(length // size, n)
                bins[length - each * size].append(Recipe(n // each, [(size, each)]))
                n %= each
                continue
            box = bins[gap].pop()
            each = min(gap // size, n)
            used = min(box.count, n // each)
            if used < box.count:
                bins[gap].append(Recipe(box.count - used, box.parts))
            bins[gap - each * size].append(Recipe(used, [*box.parts, (size, each)]))
            n -= used * each
    return recipes + [r for b in bins.values() for r in b]


def _slots(recipes: list[Recipe]) -> pd.DataFrame:
    """For each recipe and length, the running numbers it takes and where they go."""
    rows, used, sequence = [], Counter(), 0
    for r in recipes:
        offset = 0
        for size, each in r.parts:
            rows.append((size, used[size], each, sequence, offset))
            used[size] += each * r.count
            offset += each * size
        sequence += r.count
    return pd.DataFrame(rows, columns=["length", "begin", "each", "sequence", "offset"]) \
        .sort_values(["length", "begin"], ignore_index=True)


def pack(docs: DataFrame, ranks: str | None = None, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``length`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text counts as
    empty: its one token is the end-of-document id. Repeated rows are packed once each. An
    empty table gives no rows. Returns ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.
    """
    pieces = written(cut_pieces(docs, read_ranks() if ranks is None else ranks, length), "pieces")
    counts = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    # One row per length and input partition, not per piece.
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    available = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = docs.sparkSession.sparkContext.broadcast(_slots(plan(available, length)))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        s = slots.value
        keys = s["length"].to_numpy() * (1 << 48) + s["begin"].to_numpy()
        for p in batches:
            nth = (p["before"] + p["nth"]).to_numpy()
            at = np.searchsorted(keys, p["length"].to_numpy() * (1 << 48) + nth, side="right") - 1
            slot = s.iloc[at].reset_index(drop=True)
            inside = nth - slot["begin"].to_numpy()
            p["sequence_id"] = slot["sequence"].to_numpy() + inside // slot["each"].to_numpy()
            p["offset"] = slot["offset"].to_numpy() + inside % slot["each"].to_numpy() * p["length"].to_numpy()
            yield p[["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]]

    return pieces.join(before, ["length", "block"]).mapInPandas(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
