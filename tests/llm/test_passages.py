"""Passages that repeat inside the lines of made-up documents."""

import random

from fennel.llm import paragraph_dedup


def prose(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_passages_inside_other_lines(spark):
    """Copies of 60 words, some with a word changed, begin and end anywhere; other documents stay out."""
    rng = random.Random(1)
    rows, planted = [], {}
    for group in range(25):
        passage = prose(rng, 60)
        for copy in range(3):
            words = list(passage)
            if copy == 2:
                words[rng.choice([0, 59])] = "changed"
            text = " ".join(prose(rng, rng.randrange(1, 90)) + words + prose(rng, rng.randrange(1, 90)))
            rows.append((len(rows), text))
            planted[len(rows) - 1] = (text.index(" ".join(words[1:59])), len(" ".join(words[1:59])))
    rows += [(1000 + i, " ".join(prose(rng, 150))) for i in range(60)] + [(None, rows[0][1]), (2000, None), (2001, "")]
    found = {r.doc_id: r for r in paragraph_dedup.removals(
        spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, removed string")).collect()}
    assert set(found) <= set(planted) and len(found) >= 0.95 * len(planted)
    for i, r in found.items():
        assert set(r.kept_for) <= set(range(i - i % 3, i))
        start, size = planted[i]
        for span in r.removed:
            # A passage that is similar enough may reach some words beyond the shared ones.
            assert start - 60 <= span.start < span.end <= start + size + 60
        assert r.n_chars_removed == sum(s.end - s.start for s in r.removed) and r.n_removed == len(r.removed)


def test_pieces_are_shuffled_once(spark, monkeypatch):
    """Equal pieces come together once; with many of them, what repeats is not looked up among all pieces again."""
    monkeypatch.setattr(paragraph_dedup.minhash, "BROADCAST_ROWS", 0)
    passage = " ".join(prose(random.Random(3), 60))
    docs = spark.createDataFrame([(i, passage) for i in range(3)], "doc_id long, text string")
    pieces = paragraph_dedup.repeated_pieces(docs)
    assert not [f for f in pieces.inputFiles() if "/pieces-" in f]
    assert {(r.doc_id, r.class_doc_id, r.removed) for r in pieces.collect()} == {(0, 0, False), (1, 0, True), (2, 0, True)}


def test_one_text_alone_repeats_nothing(spark):
    """Prose without repeats loses nothing, and neither does one word said over and over."""
    rng = random.Random(2)
    rows = [(i, " ".join(prose(rng, 3000))) for i in range(20)] + [(50, "same " * 5000)]
    assert paragraph_dedup.removals(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0


def test_cuts_follow_the_words():
    rng = random.Random(3)
    shared = prose(rng, 200)
    spans = []
    for before in (7, 93):
        text = " ".join(prose(rng, before) + shared + prose(rng, 40))
        spans.append({text[a:b] for a, b in paragraph_dedup.piece_spans(text)})
    assert len(spans[0] & spans[1]) >= 8
    assert paragraph_dedup.piece_spans("one two") == paragraph_dedup.piece_spans("") == []
