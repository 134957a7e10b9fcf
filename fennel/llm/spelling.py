"""Group spelling variants: words of a corpus that differ by one letter from a far commoner one.

Two words one edit apart share their first half or the rest of their second half, so each
word meets only those with the same half. There the words are sorted, which puts words with
a common beginning side by side: the rows of the edit matrix for that beginning, cut to a band
of one edit, are computed once and carried on into every word that continues it. When a row
has no value of one or less, the whole range of words with that beginning is passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fennel.llm import byte_words
from fennel.llm.common import key_runs, written
from fennel.operators.relational import bounded_broadcast

LEAST_LETTERS, LEAST_COUNT, TIMES_COMMONER = 7, 2, 10
# Words with the same half are compared in blocks of so many; so many are looked up at a time.
BLOCK_WORDS, WORDS_AT_ONCE = 100_000, 20_000
# Counts of a task are passed on once it has so many different words.
COUNTS_HELD = 500_000
BROADCAST_ROWS = 400_000
# ASCII letters and U+00C0 to U+00FF, as bytes of Latin-1.
_LETTERS = byte_words.byte_table(bytes(i for i in range(0xC0) if not (i < 128 and chr(i).isalpha())))
_FAR = 9


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n`` of every word of the texts with enough letters and occurrences.

    Words are maximal runs of ASCII letters and U+00C0 to U+00FF, with A-Z read as a-z.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[bytes, int] = {}

        def rows():
            return pd.DataFrame({"word": [w.decode("latin-1") for w in held], "n": list(held.values())})

        for batch in batches:
            texts = [t.encode("latin-1", "replace") for t in batch["text"].fillna("")]
            for part in byte_words.portions(texts):
                w = byte_words.words(texts[part], _LETTERS)
                long = np.flatnonzero(w.end - w.begin >= least_letters)
                _, first, times = np.unique(w.hashes[long], return_index=True, return_counts=True)
                raw = w.buffer.tobytes()
                for a, b, n in zip(w.begin[long[first]].tolist(), w.end[long[first]].tolist(), times.tolist()):
                    word = raw[a:b]
                    held[word] = held.get(word, 0) + n
                if len(held) > COUNTS_HELD:
                    yield rows()
                    held.clear()
        if held:
            yield rows()

    return (docs.select("text").mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _near(letters: np.ndarray, size: int, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows ``a, b`` one edit apart: ``a`` has ``size`` letters, ``b`` as many or one more.

    ``letters`` holds distinct words in sorted order, one per row, filled up with 0. Only words
    that agree in their first ``shared`` letters are compared.
    """
    n, width = letters.shape
    differ = letters[1:] != letters[:-1]
    common = np.r_[-1, differ.argmax(axis=1)]  # letters shared with the row before
    short = letters[:, size] == 0
    starts = np.flatnonzero(common < shared)
    found_a, found_b = [], []
    asked = np.flatnonzero(short)
    for first in range(0, len(asked), WORDS_AT_ONCE):
        word = asked[first:first + WORDS_AT_ONCE]
        # A state is a word, a range of rows with one beginning, and three cells of that
        # beginning's matrix row: one left of the diagonal, on it, and one right of it.
        group = np.searchsorted(starts, word, side="right") - 1
        low, high = starts[group], np.r_[starts[1:], n][group]
        left, on, right = (np.full(len(word), x, np.int8) for x in (1, 0, 1))
        for depth in range(shared, size + 1):
            if depth == size:
                hit = (on == 1) & short[low]
                found_a.append(word[hit])
                found_b.append(low[hit])
            begins = np.flatnonzero(common < depth + 1)
            a, b = np.searchsorted(begins, low), np.searchsorted(begins, high)
            state = np.repeat(np.arange(len(word)), b - a)
            child = np.arange(len(state)) - np.repeat(np.cumsum(b - a) - (b - a), b - a) + a[state]
            word, low, high = word[state], begins[child], np.r_[begins[1:], n][child]
            letter = letters[low, depth]

            def replaced(cell, place):
                own = letters[word, place] if 0 <= place < width else 0
                return cell[state] + (own != letter)

            new_left = np.minimum(replaced(left, depth - 1), on[state] + 1)
            new_on = np.full(len(word), _FAR) if depth >= size else np.minimum(
                np.minimum(replaced(on, depth), right[state] + 1), new_left + 1)
            new_right = np.full(len(word), _FAR) if depth + 1 >= size else np.minimum(
                replaced(right, depth + 1), new_on + 1)
            alive = (np.minimum(np.minimum(new_left, new_on), new_right) <= 1) & (letter != 0)
            word, low, high = word[alive], low[alive], high[alive]
            left, on, right = (x[alive].astype(np.int8) for x in (new_left, new_on, new_right))
            if not len(word):
                break
        else:
            hit = left == 1
            found_a.append(word[hit])
            found_b.append(low[hit])
    return (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (found_a, found_b))


def _compare(cell: pd.DataFrame, size: int, from_end: bool, apart: bool) -> pd.DataFrame:
    """What each word of some groups learns there: ``word, n_near, form_n, form``."""
    half, names = size // 2, cell["word"].to_numpy()
    raw = np.array([w.encode("latin-1") for w in names], f"S{size + 1}")
    letters = raw.view(np.uint8).reshape(len(raw), size + 1)
    if from_end:
        lengths = size + (letters[:, size] != 0)
        place = lengths[:, None] - 1 - np.arange(size + 1)
        letters = np.where(place >= 0, np.take_along_axis(letters, np.maximum(place, 0), axis=1), 0).astype(np.uint8)
        order = np.argsort(np.ascontiguousarray(letters).view(f"S{size + 1}").ravel(), kind="stable")
    else:
        order = np.argsort(raw, kind="stable")
    a, b = (order[x] for x in _near(letters[order], size, size - half if from_end else half))
    if from_end:  # pairs that share the first half as well have met there
        head = np.array([w[:half].encode("latin-1") for w in names])
        keep = head[a] != head[b]
        a, b = a[keep], b[keep]
    if apart:
        block = cell["block"].to_numpy()
        keep = block[a] != block[b]
        a, b = a[keep], b[keep]
    longer = cell["longer"].to_numpy()[b]
    a, b = np.r_[a, b[longer]], np.r_[b, a[longer]]
    n, rank = cell["n"].to_numpy(), np.argsort(np.argsort(raw, kind="stable"))
    order = np.lexsort((rank[b], -n[b], a))
    a, b = a[order], b[order]
    word, first, count = np.unique(a, return_index=True, return_counts=True)
    return pd.DataFrame({"word": names[word], "n_near": count, "form_n": n[b[first]], "form": names[b[first]]})


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``word, n_near, form_n, form`` of every word of ``words`` (``word, n``) with another one edit away.

    ``n_near`` counts those, and ``form`` is the commonest of them (the first in code-point
    order of equal ones). ``words`` holds no word twice, and each has at least two letters.
    """
    length = F.length("word")
    halves = []
    for longer in (False, True):  # a word meets those of its own length and those one letter shorter
        size = length - int(longer)
        half = F.floor(size / 2).cast("int")
        halves += [F.struct(size.alias("size"), F.lit(longer).alias("longer"), F.lit(end).alias("from_end"), part.alias("part"))
                   for end, part in ((False, F.substring("word", F.lit(1), half)),
                                     (True, F.substring("word", length - size + half + 1, size - half)))]
    keys = words.select("word", "n", F.explode(F.array(*halves)).alias("h")).select("word", "n", "h.*").where("size > 1")
    # Size and side lead the key, so that a task gets words of equal length together.
    side = F.least("size", F.lit(1 << 14)).cast("long") * 2 + F.col("from_end").cast("long")
    keys = keys.withColumn("key", F.shiftleft(side, 47).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64("size", "from_end", "part"), 17))).drop("part")
    large = keys.groupBy("key").agg(F.ceil(F.count("*") / block_words).cast("int").alias("blocks")).where("blocks > 1")
    placed = (keys.join(bounded_broadcast(written(large, "large-groups"), BROADCAST_ROWS), "key", "left")
              .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
              .withColumn("cell", F.when(F.col("blocks") > 1, F.col("key").bitwiseXOR(
                  F.shiftrightunsigned(F.xxhash64("low", "high"), 17))).otherwise(F.col("key")))
              .select("cell", "word", "n", "size", "longer", "from_end", "block", "low", "high"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in key_runs(batches, "cell"):
            for (size, from_end, low, high), cell in rows.groupby(["size", "from_end", "low", "high"], sort=False):
                if len(cell) > 1:
                    yield _compare(cell, int(size), bool(from_end), low != high)

    found = (placed.repartition("cell").sortWithinPartitions("cell")
             .mapInPandas(compare, "word string, n_near long, form_n long, form string"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                      F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best"))
            .select("word", "n_near", (-F.col("best.n")).alias("form_n"), "best.form"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``form`` from each word ends. Each step doubles the distance."""
    paths = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = paths.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = written(paths.join(onward, "root", "left"), "roots")
        paths = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where("further is not null").isEmpty():
            return paths


def variants(docs: DataFrame) -> DataFrame:
    """Every word of ``docs`` (``text``) with the form it is a variant of.

    Words have at least seven letters and two occurrences (see :func:`word_counts`). Returns
    ``word, form, root, n, n_near, form_n``. ``form`` is the commonest word one letter away (one
    inserted, left out or replaced), if it occurs at least ten times as often, else null;
    ``root`` follows forms to the last one and is the word itself if it has none. Null and empty
    texts have no words; an empty table gives no rows.
    """
    words = written(word_counts(docs), "words")
    near = near_words(words)
    known = F.col("form_n") >= TIMES_COMMONER * F.col("n")
    found = written(words.join(near, "word", "left").select(
        "word", F.when(known, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(known, F.col("form_n")).alias("form_n")), "variants")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
