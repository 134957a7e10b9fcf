"""Spelling variants against a comparison of all word pairs."""

import random
import re
from collections import Counter

import pytest

from fennel.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def expected(texts):
    """Count, compare all pairs, and follow the forms, one word at a time."""
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    counts = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t.translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


def made_up_texts(seed: int) -> list[str]:
    """Words over few letters, so that many are near each other, with counts that differ by tens."""
    rng = random.Random(seed)
    words = {"".join(rng.choices("aaabÉ", k=rng.randint(6, 9))) for _ in range(400)}
    words |= {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "abababab", "babababa"}
    return [" ".join([w] * rng.choice([1, 2, 3, 25, 400])) + rng.choice(".;-×") for w in sorted(words)] + ["", None]


@pytest.mark.parametrize("seed", [1, 2])
def test_all_pairs(spark, seed):
    texts = made_up_texts(seed)
    found = spelling.variants(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = list(map(tuple, found.collect()))
    assert len(rows) == len(set(rows)) and set(rows) == expected(texts)


def test_words_with_a_common_half_in_blocks(spark):
    """Groups cut into blocks lose no pair and count none twice."""
    docs = spark.createDataFrame([(t,) for t in made_up_texts(3)], "text string")
    words = spelling.word_counts(docs).cache()
    whole, cut = (sorted(map(tuple, spelling.near_words(words, n).collect())) for n in (100_000, 7))
    assert whole == cut and len(whole) > 100


def test_chain_and_ties(spark):
    texts = ["letters " * 900 + "lettera " * 40 + "letterab " * 3 + "letterac " * 3, "unrelated unrelated once-only"]
    found = {r["word"]: r for r in spelling.variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert found["letterab"]["form"] == "lettera" and found["letterab"]["root"] == "letters"
    assert found["letterab"]["n_near"] == 2
    assert found["unrelated"]["root"] == "unrelated" and found["unrelated"]["form"] is None


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.variants(spark.createDataFrame([(None,), ("",), ("a b c",)], "text string")).count() == 0
