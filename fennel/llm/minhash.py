"""Near-duplicate classes of text passages: MinHash banding, then exact Jaccard similarity.

A passage is a slice of a document: the whole text, or a paragraph of it. Its words are
taken in runs of five (shingles); a passage with fewer words is one shingle. Signatures of
minimum hashes are cut into bands, and passages that share a band are candidates. Each
band links its members to its smallest member only, so a band of any size makes no more
links than it has members. Within each connected group of candidates all pairs are then
compared on their full shingle sets. A group too large for one task is dealt into blocks,
and every pair of blocks is a task of its own; pairs are counted in place and never become
rows.

Equal passages have the same 64-bit fingerprint and are compared once.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fennel.llm.common import key_runs, written
from fennel.llm.components import connected_components
from fennel.operators.relational import bounded_broadcast

SHINGLE_WORDS, SIMILARITY = 5, 0.8
# A block of a candidate group holds about so many passages and shingles at most.
BLOCK_PASSAGES, BLOCK_SHINGLES = 1500, 1_000_000
COLUMNS_AT_ONCE = 4096
# Small groups are compared together, up to so many passages; so many bytes of shingles count as one more.
PASSAGES_TOGETHER, WEIGHT_BYTES = 100, 16_384
# Passages are signed together, up to so many and so many characters (a longer one goes by itself).
PASSAGES_AT_ONCE, CHARACTERS_AT_ONCE = 20_000, 200_000
# Side tables up to this many rows (of some 50 bytes) are broadcast, larger ones shuffled.
BROADCAST_ROWS = 400_000
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def choose_bands(similarity: float, recall: float, hashes: int) -> tuple[int, int]:
    """Most rows a band can have so that pairs of ``similarity`` meet with chance ``recall``.

    More rows mean fewer chance meetings; the bands needed then grow, up to ``hashes``
    minimum hashes in all.
    """
    for rows in range(hashes, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))
        if bands * rows <= hashes:
            return bands, rows
    raise ValueError("too few hashes for this recall")


def fingerprint(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(),
                          "little", signed=True)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(27))


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, base, np.uint64)])


_BLANK = np.array([chr(c).isspace() for c in range(0x3001)])
_UP, _DOWN = _powers(int(_PRIME), 1 << 18), _powers(pow(int(_PRIME), -1, 1 << 64), 1 << 18)


def placed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all ``texts``, joined by line feeds, and where each begins and ends there.

    A word's hash is a polynomial in its characters, read off as the difference of two
    running sums, so no word becomes an object of its own.
    """
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    up, down = (_UP, _DOWN) if len(codes) < len(_UP) else (
        _powers(int(_PRIME), len(codes)), _powers(pow(int(_PRIME), -1, 1 << 64), len(codes)))
    blank = _BLANK[np.minimum(codes, len(_BLANK) - 1)] & (codes < len(_BLANK))
    edge = np.flatnonzero(np.diff(blank, prepend=True))  # words begin and end in turn: a blank comes last
    begin, end = edge[::2], edge[1::2]
    sums = np.cumsum(_mix((codes + np.uint64(1)) * _PRIME) * up[:len(codes)])
    before = np.where(begin > 0, sums[begin - 1], np.uint64(0)) if len(begin) else np.zeros(0, np.uint64)
    return _mix((sums[end - 1] - before) * down[begin]), begin, end


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all ``texts``, and how many words each text has."""
    hashes, begin, _ = placed_words(texts)
    stops = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    return hashes, np.diff(np.searchsorted(begin, stops), prepend=0)


def _combine(h: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` word hashes."""
    n = len(h) - width + 1
    total = h[:n]
    for i in range(1, width):
        total = _mix(total * _PRIME + h[i:n + i])
    return total


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; empty for a text without words."""
    h, _ = word_hashes([text])
    return np.unique(_combine(h, min(SHINGLE_WORDS, len(h)))) if len(h) else h


def band_keys(shingle_hashes: np.ndarray, begins: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band for each passage, from ``bands * rows`` minimum hashes.

    ``begins`` holds where each passage's shingles start; none is empty.
    """
    factors = _mix(np.arange(1, bands * rows + 1, dtype=np.uint64) * _PRIME) | np.uint64(1)
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(begins), 1))
    for k, factor in enumerate(factors):
        least = np.minimum.reduceat(shingle_hashes * factor, begins)
        keys[:, k // rows] = _mix(keys[:, k // rows] * _PRIME + least)
    return keys.view(np.int64)


def signatures(texts: list[str], bands: int, rows: int) -> tuple[np.ndarray, list]:
    """Number of shingles (repeats included) and band keys of each text; none without words.

    The shingles of neighbouring texts are computed in one array, from which those that
    reach into the next text are taken out.
    """
    sizes, keys = [], []
    length = np.fromiter(map(len, texts), np.int64, len(texts))
    cuts = np.flatnonzero(np.diff(np.cumsum(length) // CHARACTERS_AT_ONCE)) + 1
    for first, last in zip([0, *cuts], [*cuts, len(texts)]):
        h, n = word_hashes(texts[first:last])
        size = np.where(n > 0, np.maximum(n - SHINGLE_WORDS + 1, 1), 0)
        sizes.append(size)
        begins = np.cumsum(n) - n
        found = _combine(np.concatenate([h, np.zeros(SHINGLE_WORDS - 1, np.uint64)]), SHINGLE_WORDS)
        for i in np.flatnonzero((n > 0) & (n < SHINGLE_WORDS)):
            found[begins[i]] = _combine(h[begins[i]:begins[i] + n[i]], n[i])[0]
        inside = np.arange(len(h)) - np.repeat(begins, n) < np.repeat(size, n)
        some = n > 0
        signed = iter(band_keys(found[inside], (np.cumsum(size) - size)[some], bands, rows) if some.any() else [])
        keys += [next(signed) if has else [] for has in some]
    return np.concatenate(sizes), keys


Cut = Callable[[str], list[tuple[int, int]]]


def passages(docs: DataFrame, cut: Cut, bands: int, rows: int) -> DataFrame:
    """Every passage that ``cut`` finds in ``docs``, with fingerprint and band keys."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            spans = [(i, *span) for i, text in enumerate(texts) for span in cut(text)]
            for first in range(0, len(spans), PASSAGES_AT_ONCE):
                some = spans[first:first + PASSAGES_AT_ONCE]
                at, start, end = (np.array(x) for x in zip(*some))
                parts = [texts[i][a:b] for i, a, b in some]
                sizes, keys = signatures(parts, bands, rows)
                yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64").array[at], "start": start, "end": end,
                                    "node": list(map(fingerprint, parts)), "size": sizes, "bands": keys})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        sign, "doc_id long, start long, end long, node long, size long, bands array<long>")


def _candidates(found: DataFrame) -> DataFrame:
    """``node, component`` of passages that share a band with a different one."""
    keys = found.select("node", F.explode("bands").alias("band"))
    shared = written(keys.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high"))
                     .where("low < high").select("band", "low"), "bands")
    links = keys.join(bounded_broadcast(shared, BROADCAST_ROWS), "band").where("node != low")
    return connected_components(links, "low", "node")


def _pairwise(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Shared shingles of each left with each right passage."""
    sets = [*left, *right]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    begin = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    # Shingles with the same owners count together: near copies leave few such patterns.
    code = np.add.reduceat(_mix(np.arange(1, len(sets) + 1, dtype=np.uint64) * _PRIME)[owner], begin)
    _, first, weight = np.unique(code, return_index=True, return_counts=True)
    size = np.diff(np.r_[begin, len(values)])
    several = size[first] > 1
    first, weight = first[several], weight[several]
    shared = np.zeros((len(left), len(right)))
    for i in range(0, len(first), COLUMNS_AT_ONCE):
        part, w = first[i:i + COLUMNS_AT_ONCE], weight[i:i + COLUMNS_AT_ONCE]
        has = np.zeros((len(sets), len(part)), np.float32)
        column = np.repeat(np.arange(len(part)), size[part])
        within = np.arange(len(column)) - np.repeat(np.cumsum(size[part]) - size[part], size[part])
        has[owner[np.repeat(begin[part], size[part]) + within], column] = 1
        shared += (has[:len(left)] * w.astype(np.float32)) @ has[len(left):].T
    return shared


def _links(left: pd.DataFrame, right: pd.DataFrame | None, similarity: float) -> pd.DataFrame:
    """Links of each passage within its block (``right`` is None) or between two blocks.

    ``left`` may hold several blocks: only passages of the same ``group`` are linked.
    """
    other = left if right is None else right
    a, b = ([np.frombuffer(x, np.uint64) for x in side["shingles"]] for side in (left, other))
    both = _pairwise(a, b)
    union = np.array([len(x) for x in a])[:, None] + np.array([len(x) for x in b]) - both
    linked = (both >= similarity * union) & (left["group"].to_numpy()[:, None] == other["group"].to_numpy())
    if right is None:
        np.fill_diagonal(linked, False)
    heads_a, heads_b = left["node"].to_numpy().copy(), other["node"].to_numpy().copy()
    top = np.iinfo(np.int64).max
    while True:  # the smallest node that each one reaches through links
        new_a = np.minimum(heads_a, np.where(linked, heads_b, top).min(axis=1))
        new_b = new_a if right is None else np.minimum(heads_b, np.where(linked, new_a[:, None], top).min(axis=0))
        if (new_a == heads_a).all() and (new_b == heads_b).all():
            break
        heads_a, heads_b = new_a, new_b
    out = pd.DataFrame({"node": left["node"].to_numpy(), "n_links": linked.sum(axis=1), "head": heads_a})
    if right is not None:
        out = pd.concat([out, pd.DataFrame({"node": other["node"].to_numpy(), "n_links": linked.sum(axis=0),
                                            "head": heads_b})])
    return out[out["n_links"] > 0]


def _compare(cells: DataFrame, similarity: float) -> DataFrame:
    """``node, n_links, head`` from every pair of blocks."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in key_runs(batches, "cell"):
            rows = rows.drop_duplicates(["component", "low", "high", "node"])
            rows["group"] = rows.groupby(["component", "low", "high"], sort=False).ngroup()
            within = rows["low"] == rows["high"]
            for _, cell in rows[~within].groupby("group", sort=False):
                if cell["block"].nunique() == 2:
                    low = cell["block"] == cell["low"]
                    yield _links(cell[low], cell[~low], similarity)
            blocks = rows[within]
            weight = (1 + blocks["shingles"].str.len() // WEIGHT_BYTES).groupby(blocks["group"]).sum()
            together = (weight.cumsum() - weight) // PASSAGES_TOGETHER
            for _, some in blocks.groupby(blocks["group"].map(together), sort=False):
                yield _links(some, None, similarity)

    # Every cell is a bounded unit of work.
    return (cells.withColumn("cell", F.xxhash64("component", "low", "high")).repartition("cell")
            .sortWithinPartitions("cell").mapInPandas(compare, "node long, n_links long, head long"))


def classes(docs: DataFrame, found: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``node, class, n_links`` of all passages with a near duplicate of different text.

    ``found`` holds the passages of ``docs``, as a written table. ``class`` is the smallest
    fingerprint of the class, ``n_links`` counts different texts of at least ``similarity``.
    """
    groups = _candidates(found)
    wanted = (found.join(bounded_broadcast(groups, BROADCAST_ROWS), "node").groupBy("node", "component")
              .agg(F.min(F.struct("doc_id", "start", "end")).alias("at"), F.max("size").alias("size")))
    wanted = written(wanted, "candidates")
    blocks = wanted.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_PASSAGES), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    places = (wanted.join(blocks, "component").select(
        "at.*", "node", "component", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block")))
    places = written(places.groupBy("doc_id").agg(F.collect_list(
        F.struct("start", "end", "node", "component", "block", "blocks")).alias("parts")), "places")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, parts in zip(batch["text"].fillna(""), batch["parts"]):
                for p in parts:
                    part = text[p["start"]:p["end"]]
                    if fingerprint(part) == p["node"]:  # else another row under the same doc_id
                        out.append((p["node"], p["component"], p["block"], p["blocks"],
                                    shingles(part).tobytes()))
            yield pd.DataFrame(out, columns=["node", "component", "block", "blocks", "shingles"])

    sets = (docs.select(F.col("doc_id").cast("long"), "text")
            .join(bounded_broadcast(places, BROADCAST_ROWS), "doc_id")
            .mapInPandas(read, "node long, component long, block int, blocks int, shingles binary"))
    cells = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "node", "component", "block", "shingles", F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"))
    linked = written(_compare(cells, similarity), "linked")
    # A head without a row of its own has links too: links go both ways.
    heads = connected_components(linked.where("node != head"), "head", "node")
    return (linked.groupBy("node").agg(F.sum("n_links").alias("n_links"))
            .join(heads.select("node", F.col("component").alias("class")), "node"))
