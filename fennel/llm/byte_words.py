"""Words of many texts at once, as 64-bit hashes, without an object for each word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Texts are hashed together up to so many bytes; a longer one goes by itself.
BYTES_AT_ONCE = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def byte_table(separators: bytes) -> np.ndarray:
    """What each byte counts as inside a word: A-Z as a-z, ``separators`` as 0 (no word)."""
    table = np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
    table[0] = 0xC0  # no byte of UTF-8 text, so it can stand for a null character
    table[list(separators)] = 0
    return table


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, base, np.uint64)])


_VALUES = _mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_INVERSE = pow(int(_BASE), -1, 1 << 64)
_UP, _DOWN = _powers(int(_BASE), 2 * BYTES_AT_ONCE), _powers(_INVERSE, 2 * BYTES_AT_ONCE)


class Words(NamedTuple):
    """All words of some texts, in order."""
    hashes: np.ndarray  # one per word
    counts: np.ndarray  # words of each text
    begin: np.ndarray  # place of each word in ``buffer``
    end: np.ndarray
    buffer: np.ndarray  # the texts as ``byte_table`` reads them


def words(texts: list[bytes], table: np.ndarray) -> Words:
    """Hash every maximal run of bytes that ``table`` doesn't map to 0. It must map a line feed to 0.

    A hash is a polynomial in the word's bytes, read off as the difference of two running sums.
    """
    buffer = table[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
    edges = np.flatnonzero(np.diff(buffer != 0, prepend=False))
    begin, end = edges[::2], edges[1::2]
    up, down = (_UP, _DOWN) if len(buffer) < len(_UP) else (
        _powers(int(_BASE), len(buffer)), _powers(_INVERSE, len(buffer)))
    sums = np.cumsum(np.r_[np.uint64(0), _VALUES[buffer] * up[:len(buffer)]])
    stops = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    return Words(_mix((sums[end] - sums[begin]) * down[begin]), np.diff(np.searchsorted(begin, stops), prepend=0),
                 begin, end, buffer)


def portions(texts: list[bytes]) -> Iterator[slice]:
    """Cut a list of texts into slices of about ``BYTES_AT_ONCE`` bytes."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BYTES_AT_ONCE:
            yield slice(first, i)
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield slice(first, len(texts))
