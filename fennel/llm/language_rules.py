"""Reject documents whose letters and words are distributed like those of no language.

Each text becomes two histograms, one over classes of characters and one over common
words. Both are compared with references per language, summed over the whole corpus, by
the Jensen-Shannon distance. A text is rejected when it is far from the reference of its own
language and from those of all large ones. Texts too short for a stable histogram, and
texts in a language with too little text for a reference, are not compared. Two plain rules
come first: at least ten words, and at most a fifth of them in word sequences that the text
repeats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fennel.llm.common import written
from fennel.operators.relational import bounded_broadcast

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20
# Common words of four languages; in texts of others they are rare, which is as telling.
COMMON_WORDS = ("the of and to in is that it for was on are with as be at by this from or "
                "der die das und den von zu mit sich des ist im dem nicht ein eine auf als auch "
                "de la le et les des en un du une que est pour qui dans par sur au "
                "el los las y del se por con una su para no lo al como").split()
CLASSES = ("lower", "upper", "digit", "stop", "symbol", "other")
STOPS = ".,;:!?'\"()-"
# Characters a text needs to be compared by character classes, words by common words.
LEAST_CHARACTERS, LEAST_COMPARED_WORDS = 60, 60
# Allowed distance: a fixed part, and one for the chance in few characters or words, which
# falls with the root of their number.
CLASS_DISTANCE, CLASS_NOISE = 0.13, 3.0
WORD_DISTANCE, WORD_NOISE = 0.17, 1.2
# Words a language needs for a reference: chance then moves it little.
LEAST_REFERENCE_WORDS = 2000
# Languages with this share of the corpus, at most 1,000, are compared with every text.
LARGE_SHARE = 0.001
BROADCAST_LANGUAGES = 100_000  # of some 600 bytes


def _class_table() -> np.ndarray:
    """Class of each character of the Basic Multilingual Plane; others count as 'other'."""
    table = np.full(0x10000, CLASSES.index("other"), np.uint8)
    for code in range(0x3000):
        c = chr(code)
        table[code] = CLASSES.index("lower" if c.islower() else "upper" if c.isupper() else "digit" if c.isdigit()
                                    else "stop" if c in STOPS else "other" if c.isalpha() or not c.isprintable()
                                    else "symbol")
    return table


class _WordBins(dict):
    """Histogram bin of a word as written, remembered; bin 0 is for words that aren't common."""

    def __init__(self):
        self._common = {w: i for i, w in enumerate(dict.fromkeys(COMMON_WORDS), 1)}
        self.size = len(self._common) + 1

    def __missing__(self, word: str) -> int:
        found = self._common.get(word.strip(STOPS).lower(), 0)
        if found:
            self[word] = found
        return found


def repeated_words(words: list[str], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words found at least twice."""
    runs = list(zip(*(words[i:] for i in range(window))))
    if len(set(runs)) == len(runs):
        return 0
    first: dict[tuple, int] = {}
    covered = np.zeros(len(words) + 1, np.int64)
    for i, run in enumerate(runs):
        j = first.setdefault(run, i)
        if j != i:
            for k in (i, j):
                covered[k] += 1
                covered[min(k + window, len(words))] -= 1
    return int((covered.cumsum()[:-1] > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def describe(docs: DataFrame) -> DataFrame:
    """Counts and both histograms of every text, under the row's ``doc_id`` and ``lang``."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classes, bins = _class_table(), _WordBins()
        for batch in batches:
            rows = []
            for doc_id, text_hash, lang, text in zip(*(batch[c] for c in ("doc_id", "text_hash", "lang", "text"))):
                words = WORD.findall(text or "")
                joined = "".join(words)
                codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
                letters = np.bincount(classes[np.minimum(codes, 0xFFFF)], minlength=len(CLASSES))
                common = np.bincount(np.fromiter(map(bins.__getitem__, words), np.int64, len(words)),
                                     minlength=bins.size)
                rows.append((doc_id, text_hash, lang, len(words), len(joined), sum(map((text or "").count, SYMBOLS)),
                             repeated_lines(text or ""), repeated_words(words), letters, common))
            yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                              "n_repeat_words", "letters", "common"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("lang").cast("string"),
                       "text").mapInPandas(
        measure, "doc_id long, text_hash long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                 "n_repeat_words long, letters array<long>, common array<long>")


def references(described: DataFrame) -> DataFrame:
    """``lang, reference, large``: summed histograms, one after the other, of each language with enough text."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                sums = np.concatenate([np.stack(part["letters"]).sum(0), np.stack(part["common"]).sum(0)])
                yield pd.DataFrame({"lang": lang, "bin": np.arange(len(sums)), "n": sums})

    sums = (described.where(F.col("lang").isNotNull()).select("lang", "letters", "common")
            .mapInPandas(add, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")))
    letters = F.col("bin") < len(CLASSES)
    per_lang = sums.groupBy("lang").agg(
        F.sum(F.when(letters, F.col("n")).otherwise(0)).alias("chars"), F.sum(F.when(~letters, F.col("n")).otherwise(0)).alias("words"),
        F.sort_array(F.collect_list(F.struct("bin", "n")))["n"].alias("reference"))
    total = per_lang.agg(F.sum("chars").alias("total"))
    return per_lang.crossJoin(F.broadcast(total)).where(F.col("words") >= LEAST_REFERENCE_WORDS).select(
        "lang", "reference", (F.col("chars") >= LARGE_SHARE * F.col("total")).alias("large"))


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of ``p`` to its row of ``q``, or to the only one."""
    def entropy(p):
        return -(p * np.log2(p, where=p > 0, out=np.zeros_like(p))).sum(axis=1)

    p, q = (x / np.maximum(x.sum(axis=1, keepdims=True), 1) for x in (p, q))
    return np.sqrt(np.maximum(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2, 0))


def nearest_distance(histograms: np.ndarray, known: np.ndarray, own: list[np.ndarray | None]) -> np.ndarray:
    """Distance of each row to the nearest of the ``known`` references and its ``own``, if it has one."""
    best = np.ones(len(histograms))
    for q in known:
        best = np.minimum(best, distance(histograms, q[None]))
    has = np.array([q is not None for q in own], bool)
    if has.any():
        best[has] = np.minimum(best[has], distance(histograms[has], np.stack([q for q in own if q is not None]).astype(float)))
    return best


def judge(docs: DataFrame, keep_text_hash: bool = False) -> DataFrame:
    """Counts and verdict of every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    A null text counts as one without words and fails. A null language joins no reference
    but is compared with those of all large languages. Where a text's language has too little
    text for a reference, only the plain rules decide. Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, class_distance, word_distance``; with
    ``keep_text_hash`` also the hash of the text, to tell apart rows that share a ``doc_id``.
    """
    described = written(describe(docs), "described")
    found = written(references(described), "references")
    large = found.where("large").select("lang", "reference").toPandas()
    width = len(CLASSES) + _WordBins().size
    known = docs.sparkSession.sparkContext.broadcast(
        (set(large["lang"]), np.array(large["reference"].tolist(), float).reshape(-1, width)))
    small = bounded_broadcast(found.where("not large").select("lang", "reference"), BROADCAST_LANGUAGES)
    counts = ["doc_id", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        langs, table = known.value
        letters, common = table[:, :len(CLASSES)], table[:, len(CLASSES):]
        for d in batches:
            if d.empty:
                continue
            out = d[counts].copy()
            n = d["n_words"]
            own = d["reference"].tolist()
            compared = np.array([q is not None or lang in langs or (pd.isna(lang) and len(langs) > 0)
                                 for q, lang in zip(own, d["lang"])], bool)
            out["base_failed"] = (n < LEAST_WORDS) | (100 * d["n_repeat_words"] > MOST_REPEATED_PERCENT * n)
            out["class_distance"] = np.where(compared & (d["word_chars"] >= LEAST_CHARACTERS), nearest_distance(
                np.stack(d["letters"]).astype(float), letters, [q if q is None else q[:len(CLASSES)] for q in own]), 0.0)
            out["word_distance"] = np.where(compared & (n >= LEAST_COMPARED_WORDS), nearest_distance(
                np.stack(d["common"]).astype(float), common, [q if q is None else q[len(CLASSES):] for q in own]), 0.0)
            out["kept"] = ~out["base_failed"] \
                & (out["class_distance"] <= CLASS_DISTANCE + CLASS_NOISE / np.sqrt(np.maximum(d["word_chars"], 1))) \
                & (out["word_distance"] <= WORD_DISTANCE + WORD_NOISE / np.sqrt(np.maximum(n, 1)))
            yield out

    judged = described.join(small, "lang", "left").mapInPandas(
        decide, "doc_id long, text_hash long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                "base_failed boolean, kept boolean, class_distance double, word_distance double")
    return judged if keep_text_hash else judged.drop("text_hash")
