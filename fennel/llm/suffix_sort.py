"""Suffix array of a byte string by two-stage sorting, and its long common prefixes."""

from __future__ import annotations

import numpy as np


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    out = np.zeros(len(data), np.uint64)
    for k in range(8):
        out = (out << np.uint64(8)) | padded[k:k + len(data)]
    return out


def _smaller_than_successor(data: np.ndarray) -> np.ndarray:
    """Whether the suffix at each position sorts before the one that follows it."""
    last = np.flatnonzero(np.r_[data[1:] != data[:-1], True])  # last positions of runs of one byte
    rises = np.zeros(len(last), bool)  # the final run sorts after its own tail
    rises[:-1] = data[last[:-1]] < data[last[:-1] + 1]
    return np.repeat(rises, np.diff(np.r_[-1, last]))


def _sort_directly(starts: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Order ``starts`` by the ``depth`` bytes from there on, refining only what still ties."""
    by_word = np.argsort(words)
    rank = np.empty(len(words), np.int64)
    rank[by_word] = np.cumsum(np.r_[1, words[by_word[1:]] != words[by_word[:-1]]])
    order = starts[np.argsort(rank[starts])]
    group = rank[order]
    for k in range(8, depth, 8):
        same = group[1:] == group[:-1]
        tied = np.flatnonzero(np.r_[same, False] | np.r_[False, same])
        if not len(tied):
            break
        at = order[tied] + k
        key = (group[tied] << 31) | np.where(at < len(rank), rank[np.minimum(at, len(rank) - 1)], 0)
        again = np.argsort(key)
        order[tied], key = order[tied][again], key[again]
        step = np.r_[True, ~same]
        step[tied[1:]] |= key[1:] != key[:-1]
        group = np.cumsum(step)
    return order


def suffix_array(data: np.ndarray, depth: int, words: np.ndarray | None = None) -> np.ndarray:
    """Positions of ``data`` in the order of their suffixes, exact on the first ``depth`` bytes.

    Only suffixes smaller than their successor are sorted directly. Every other one stands
    behind a suffix of smaller or equal first byte, so scanning the buckets in order meets
    the suffixes in the order in which their predecessors belong into later buckets.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    small = _smaller_than_successor(data)
    sorted_small = _sort_directly(np.flatnonzero(small), eight_bytes(data) if words is None else words, depth)
    first = data[sorted_small]
    cuts = np.searchsorted(first, np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([len(data) - 1]))
    out = []
    for c in range(256):
        own, wave = list(waiting[c]), np.concatenate(waiting[c]) if waiting[c] else np.zeros(0, np.int64)
        while len(wave):  # runs of one byte induce suffixes into their own bucket
            wave = wave[wave > 0] - 1
            wave = wave[(data[wave] == c) & ~small[wave]]
            own.append(wave)
        bucket = np.concatenate([*own, sorted_small[cuts[c]:cuts[c + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[(data[before] > c) & ~small[before]]
        kinds = data[before]
        order = np.argsort(kinds, kind="stable")
        kinds, before = kinds[order], before[order]
        for d in np.unique(kinds):
            waiting[d].append(before[np.searchsorted(kinds, d):np.searchsorted(kinds, d, side="right")])
    return np.concatenate(out).astype(np.int64)


def starts_earlier(data: np.ndarray, valid: np.ndarray, length: int) -> np.ndarray:
    """Positions whose ``length`` bytes also start at an earlier position, both in ``valid``.

    Neighbours in the suffix array with a common prefix of ``length`` bytes form groups; in
    each, all but the smallest position are returned.
    """
    words = eight_bytes(data)
    order = suffix_array(data, length, words)
    order = order[valid[order]]
    alike = np.arange(1, len(order))
    for k in [*range(0, length - 8, 8), length - 8]:
        alike = alike[words[order[alike] + k] == words[order[alike - 1] + k]]
    new_group = np.ones(len(order), bool)
    new_group[alike] = False
    group = np.cumsum(new_group) - 1
    if not len(order):
        return order
    least = np.minimum.reduceat(order, np.flatnonzero(new_group))
    return order[order != least[group]]
