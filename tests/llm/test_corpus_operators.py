"""Corpus operators against brute force, on small rows made up for the tests."""

import hashlib
import itertools
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fennel.llm import (components, decontaminate, language_rules, line_dedup, line_quality, minhash, ngram_join, packing,
                        paragraph_dedup, repeated_bytes, secret_scan, suffix_sort, url_reputation)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n, vocabulary=3000):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(vocabulary)}x" for _ in range(n))


def edited(text, seed, n):
    words, r = text.split(), random.Random(seed)
    for i in r.sample(range(len(words)), n):
        words[i] = f"new{seed}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Prose, copies, near copies, a shared passage, and odd rows: nulls, blanks, a repeated row."""
    out = [(i, prose(i, 80)) for i in range(12)]
    out += [(20 + i, edited(prose(0, 80), i, 1)) for i in range(4)] + [(30, prose(1, 80)), (31, prose(1, 80))]
    passage = prose(99, 60)
    out += [(40 + i, f"{prose(50 + i, 30)}\n{passage}\n{prose(70 + i, 30)}") for i in range(3)]
    out += [(60, None), (61, ""), (62, " \n "), (63, "one two"), (64, "ä€𝄞 " * 60), (65, "a" * 5000), (None, prose(3, 80)), (30, prose(1, 80))]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, None) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components(spark):
    r = random.Random(5)
    edges = [(r.randrange(60), r.randrange(60)) for _ in range(40)] + [(100, i) for i in range(101, 140)]
    root = {n: n for e in edges for n in e if e[0] != e[1]}
    for _ in root:
        for a, b in edges:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == root and len(got) == len(root)


def test_near_duplicates_match_all_pairs(docs, texts):
    def grams(t):
        w = (t or "").split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    got = sorted((r.doc_id, r.class_id, r.n_links) for r in ngram_join.near_duplicates(docs).collect() if r.doc_id is not None)
    different = {t for _, t in texts if grams(t)}
    links = {t: sum(len(grams(t) & grams(u)) >= 0.8 * len(grams(t) | grams(u)) for u in different - {t}) for t in different}
    assert [g[2] for g in got] == [links.get(t, 0) for _, t in sorted((x for x in texts if x[0] is not None), key=lambda x: x[0])]
    classes = {i: c for i, c, _ in got}
    assert {classes[i] for i in (0, 20, 21, 22, 23)} == {0} and classes[31] == classes[30] == 1
    assert classes[60] == 60 and classes[61] == 61 and classes[40] == 40


def test_one_document_of_each_class_stays(docs):
    kept = [r.doc_id for r in ngram_join.keep_one(docs).collect()]
    assert {0, 1, 40, 60, 61, None} <= set(kept) and not {20, 21, 30, 31} & set(kept) and len(kept) == len(set(kept))


def test_blocks_of_a_large_group_count_every_pair(docs, monkeypatch):
    whole = {r.doc_id: r.n_links for r in ngram_join.near_duplicates(docs).collect()}
    monkeypatch.setattr(minhash, "BLOCK_PASSAGES", 2)
    assert {r.doc_id: r.n_links for r in ngram_join.near_duplicates(docs).collect()} == whole


def test_repeated_paragraphs(docs):
    lost = {r.doc_id: r for r in paragraph_dedup.removals(docs).collect()}
    assert lost[40].n_removed == 0 and lost[41].n_removed == lost[42].n_removed == 1
    assert lost[42].kept_for == [40] and lost[20].n_chars_removed > 0.6 * len(edited(prose(0, 80), 0, 1)) and 5 not in lost and 60 not in lost


def test_lines_are_kept_once(docs):
    out = line_dedup.deduplicate_lines(docs).collect()
    by_id = {r.doc_id: r for r in out}
    assert prose(99, 60) in by_id[40].text and prose(99, 60) not in by_id[41].text and by_id[41].n_lines_removed == 1
    assert by_id[5].text == prose(5, 80) and by_id[60].text is None and by_id[61].text == "" and 21 not in by_id


def character_runs(line):
    return {line[i:i + 8] for i in range(len(line) - 7)}


def alike(a, b):
    return len(character_runs(a) & character_runs(b)) >= 0.8 * len(character_runs(a) | character_runs(b))


def lines_left(spark, lines):
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").repartition(3)
    return sorted(r.doc_id for r in line_dedup.deduplicate_lines(docs).collect())


def test_lines_that_differ_after_the_start_of_a_word_stay(spark):
    # Addresses, records and a text without spaces, made up for the test.
    r = random.Random(6)
    tail = ["".join(r.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(30)) for _ in range(9)]
    kanji = ["".join(chr(0x4E00 + r.randrange(5000)) for _ in range(40)) for _ in range(3)]
    lines = ([f"https://{t}" for t in tail[:3]] + [f"record-0\t{t}" for t in tail[3:6]] + [f"\u4eca\u65e5\u306f\u3068\u3066\u3082\u826f\u3044{k}" for k in kanji])
    assert lines_left(spark, lines) == list(range(len(lines)))


def test_short_similar_lines_share_a_band(spark):
    r, pairs = random.Random(3), []
    while len(pairs) < 600:
        words = ["".join(r.choice("abcdefghij") for _ in range(r.randint(2, 9))) for _ in range(10)]
        changed = list(words)
        changed[r.randrange(10)] += r.choice("abc")
        a, b = " ".join(words), " ".join(changed)
        if 0.8 <= len(character_runs(a) & character_runs(b)) / len(character_runs(a) | character_runs(b)) <= 0.85:
            pairs.append((a, b))
    lines = spark.createDataFrame([(i, x) for i, pair in enumerate(pairs) for x in pair], "doc_id long, text string")
    keys = line_dedup.signed_lines(lines).selectExpr("first_doc", "explode(keys) as band")
    met = keys.groupBy("first_doc", "band").count().where("count > 1").select("first_doc").distinct().count()
    assert met >= 0.97 * len(pairs)


@pytest.mark.parametrize("block", [500, 7])
def test_all_pairs_of_a_group_of_lines_are_compared(spark, monkeypatch, block):
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", block)
    lines = [prose(7, 40)] + [edited(prose(7, 40), i, 2) for i in range(100)]
    root = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j in range(i):
            if alike(a, lines[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    assert lines_left(spark, lines) == sorted(set(root))


def test_benchmark_passages_with_substituted_words(spark, docs):
    item = prose(200, 30)
    found = docs.unionByName(spark.createDataFrame(
        [(90, f"{prose(1, 9)} {item} {prose(2, 9)}", "en", "s", 1), (91, prose(8, 20) + " " + edited(item, 3, 3), "en", "s", 1)], SCHEMA))
    items = spark.createDataFrame([(1, item), (2, prose(201, 30)), (3, None), (4, "short one")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.contaminated(found, items).collect()} == {(90, 1), (91, 1)}
    assert decontaminate.clean_documents(found, items).count() == docs.count()


def test_no_accepted_overlap_is_missed(spark):
    """Every way to replace words of an item that leaves enough of them, for items of all short lengths."""
    rows, want = [], set()
    items = [(n, " ".join(f"i{n}w{k}" for k in range(n))) for n in range(1, 14)]
    for n, text in items:
        most = n // 4 if n >= decontaminate.TOLERANT_WORDS else 0
        for replaced in [*itertools.combinations(range(n), most), *itertools.combinations(range(n), most + 1)]:
            words = ["other" if k in replaced else w for k, w in enumerate(text.split())]
            rows.append((len(rows), f" before {' '.join(words)} \n"))
            if len(replaced) == most and n >= decontaminate.LEAST_WORDS:
                want.add((len(rows) - 1, n))
    found = decontaminate.contaminated(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want


def test_suffix_array():
    r = np.random.default_rng(1)
    for n in (1, 2, 7, 60, 300):
        for letters in (1, 2, 4):
            data = r.integers(97, 97 + letters, n).astype(np.uint8)
            raw = data.tobytes()
            assert suffix_sort.suffix_array(data, n + 8).tolist() == sorted(range(n), key=lambda i: raw[i:])


@pytest.mark.parametrize("most", [50_000, 1])
def test_repeated_strings_match_a_scan(docs, texts, monkeypatch, most):
    monkeypatch.setattr(repeated_bytes, "MOST_SEGMENTS", most)
    seen, want = set(), []
    order = sorted(texts, key=lambda x: (x[0] is not None, x[0] or 0))
    for doc_id, text in order:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(data[i:i + 100])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        want.append((str(doc_id), len(data), int(gone.sum()), hashlib.sha256(kept).hexdigest()))
    got = [(str(r.doc_id), r.n_bytes, r.n_removed, r.kept_sha256) for r in repeated_bytes.remove_repeats(docs).collect()]
    assert sorted(got) == sorted(want)


def test_repeats_far_into_a_long_text_are_found():
    data = np.random.default_rng(3).integers(0, 256, 8_500_000).astype(np.uint8)
    data[8_450_000:8_450_400] = data[1000:1400]
    found = repeated_bytes.segments(data, np.array([len(data)]))
    again = found[found.duplicated(["anchor", "content"])]
    assert len(again) and again["begin"].between(8_450_000, 8_450_400).all()
    assert found["middle"].between(0, found["stop"] - found["begin"] - repeated_bytes.GRAM).all()


def test_packing_round_trip(docs, texts):
    import os
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(docs, length=64).toPandas()
    pieces = sorted(rows["ids_crc32"])
    want = []
    for _, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        head = len(ids) % 64 or 64
        want += [zlib.crc32(np.array(ids[max(0, e - 64) if e > head else 0:e], "<u4").tobytes()) for e in range(head, len(ids) + 1, 64)]
    assert pieces == sorted(want)
    for _, s in rows.sort_values("offset").groupby("sequence_id"):
        assert s["offset"].tolist() == [0, *s["length"].cumsum().tolist()[:-1]] and s["length"].sum() <= 64


def test_added_token_inside_a_text():
    import os
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    words = packing.WordTokens(packing.read_ranks())
    for text in ("<|endoftext|>", "one <|endoftext|> two  three", "<|endoftext|><|endoftext|> x", "a<|endoftext|"):
        assert np.frombuffer(words.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_columns_with_the_names_of_results(spark):
    """A column of the input that is named like a result gives way to it; no column comes twice."""
    rows = spark.createDataFrame([(1, "same line of more than thirty characters", 7), (2, "short", 8)],
                                 "doc_id long, text string, n_lines_removed int")
    out = line_dedup.deduplicate_lines(rows)
    assert out.columns == ["doc_id", "text", "n_lines_removed"] and {r.n_lines_removed for r in out.collect()} == {0}


def test_plan_uses_every_piece():
    have = {2048: 5, 2000: 3, 48: 1, 20: 2, 28: 2, 1000: 7, 1: 50}
    plan = packing.plan(have)
    used = {}
    for r in plan:
        assert sum(s * k for s, k in r.parts) <= 2048
        for s, k in r.parts:
            used[s] = used.get(s, 0) + k * r.count
    assert used == have


def test_secrets(spark):
    key = "q8Zr2LmXv7TtB4nKe9WsYh3c"  # made up
    rows = [(1, f"the password = hunter2x and AKIA{'A1' * 8} so"), (2, f"see {key} here"), (3, "tokenisation of ordinary_identifiers_in_text " * 20),
            (4, None), (5, "token: abc"), (6, "0123456789abcdef" * 2)]
    r = random.Random(4)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    samples = [("".join(r.choice(letters) for _ in range(24)), True) for _ in range(300)]
    samples += [("_".join(r.choice("user order total count of the in name Page Index".split()) for _ in range(5)), False) for _ in range(2000)]
    pairs = secret_scan.character_pairs(spark.createDataFrame(samples, "text string, random boolean"))
    got = {r.doc_id: r for r in secret_scan.scan(spark.createDataFrame(rows, "doc_id long, text string"), pairs).collect()}
    assert got[1].spans == "assign:4:23,access:28:48" and got[2].spans == "random:4:28" and got[6].n_hex == 1
    assert got[3].spans == got[4].spans == got[5].spans == "" and got[4].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_page_verdicts(spark):
    urls = ["http://Www.Example.com/en/1?x", "https://a.example.com/en/2", "http://b.net/es/3", "http://shop.bad.org/1", "http://good.org/2#a", None, "no address"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("http://shop.bad.org/x", False)] * 40 + [("http://good.org/x", True)] * 40, "url string, good boolean")
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_reputation.judge_pages(pages, outcomes).orderBy("page_id").collect()]
    assert got == [("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("a.example.com", "/en/2", "example.com/en/", "block"),
                   ("b.net", "/es/3", "net/es/", "block"), ("shop.bad.org", "/1", None, "block"), ("good.org", "/2", None, "allow"),
                   ("", "", None, "allow"), ("", "", None, "allow")]


def test_hosts_without_labels_follow_their_domain(spark):
    labelled = [(f"http://h{i}.bad.org/x", False) for i in range(8)] * 20 + [(f"http://h{i}.good.org/x", True) for i in range(8)] * 60
    labelled += [("http://a.spam/x", False)] * 90
    outcomes = spark.createDataFrame(labelled, "url string, good boolean")
    urls = ["http://new.bad.org/1", "http://new.good.org/1", "http://other.org/1", "http://b.spam/1", "http://new.info/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_reputation.judge_pages(pages, outcomes).orderBy("page_id").collect()
    assert [r.verdict for r in got] == ["block", "allow", "allow", "block", "allow"] and all(r.rate is not None for r in got)
    unlabelled = url_reputation.judge_pages(pages, outcomes.limit(0)).collect()
    assert [r.verdict for r in unlabelled] == ["allow"] * 5


def test_rule_counts():
    words = "a b c d e x a b c d e y".split()
    assert language_rules.repeated_words(words) == 10 and language_rules.repeated_words(["z"] * 6) == 6
    assert language_rules.repeated_lines("a\n \nb\na\n \na") == 2


def test_quality_rules_reject_symbols_and_keep_prose(spark):
    r = random.Random(2)
    common = "the of and to in is that it for was".split()
    good = [" ".join(r.choice(common) if r.random() < 0.4 else prose(r.random(), 1, 10 ** 6)[:9].translate(str.maketrans("0123456789", "abcdefghij"))
                     for _ in range(120)) for _ in range(30)]
    rows = [(i, t, "en") for i, t in enumerate(good)] + [(100, "#### $$$$ %%%% &&&& " * 3 + " ".join(f"@#{i}$%" for i in range(100)), "en"), (101, None, None)]
    got = {r.doc_id: r.kept for r in language_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(got[i] for i in range(30)) and not got[100] and not got[101]


def test_prose_of_rare_languages_is_kept(spark):
    # Made-up languages: a large one with many common words, two rare ones without any.
    r = random.Random(8)
    common = "the of and to in is that it for was".split()
    def text(share, n):
        return " ".join(r.choice(common) if r.random() < share else "".join(r.choice("abcdefgh") for _ in range(7)) for _ in range(n))
    rows = [(i, text(0.4, 20_000), "en") for i in range(200)]
    rows += [(1000 + i, text(0, 200), "rare") for i in range(12)] + [(2000, text(0, 200), "single"), (2001, text(0, 200), "en")]
    rows += [(2002, " ".join(f"@#{i}$%" for i in range(200)), "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {x.doc_id: x.kept for x in language_rules.judge(docs).collect()}
    assert all(got[i] for i in [0, *range(1000, 1012), 2000]) and not got[2001] and not got[2002]


def test_line_model_separates_held_out_documents(spark):
    rows = [(i, "\n".join((prose(i * 9 + k, 12) if i % 2 else "@@ ## !! " * 6) for k in range(4))) for i in range(80)] + [(200, None), (201, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2 == 1) for i in range(40)] + [(None, True), (999, False)], "doc_id long, good boolean")
    got = {r.doc_id: r for r in line_quality.score_documents(docs, line_quality.train(docs, labels)).collect()}
    assert all(got[i].predicted == i % 2 for i in range(40, 80)) and 0 <= got[200].score == got[201].score <= 1


def test_empty_tables(spark, no_docs):
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, good boolean")
    for out in (ngram_join.near_duplicates(no_docs), ngram_join.keep_one(no_docs), paragraph_dedup.removals(no_docs),
                line_dedup.deduplicate_lines(no_docs), decontaminate.contaminated(no_docs, items), packing.pack(no_docs),
                repeated_bytes.remove_repeats(no_docs), language_rules.judge(no_docs), secret_scan.scan(no_docs),
                line_quality.score_documents(no_docs, line_quality.train(no_docs, labels))):
        assert out.columns and out.count() == 0


def test_bits_tell_distant_lines_apart(spark):
    rng = random.Random(4)
    line = " ".join(rng.choice(["amber", "cedar", "flint", "maple", "river", "stone"]) + str(rng.randrange(99)) for _ in range(30))
    # Made-up lines: one with a changed word, one of other words.
    lines = [line, line.replace(line.split()[7], "birch", 1), " ".join(f"{w[::-1]}" for w in line.split())]
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select(line_dedup._run_set(F.col("line")).alias("runs"))
    found = [(set(r.runs), r.bits) for r in rows.select("runs", line_dedup._parities(F.col("runs")).alias("bits")).collect()]
    for (a, x), (b, y) in itertools.combinations(found, 2):
        apart = sum(((p ^ q) & (2**64 - 1)).bit_count() for p, q in zip(x, y))
        assert apart <= len(a ^ b)
        assert (apart * 9 <= len(a) + len(b)) == (5 * len(a & b) >= 4 * len(a | b))


def test_runs_of_a_row_leave_signatures_alone(spark, monkeypatch):
    lines = spark.createDataFrame([(n, ("made-up words %d of a line that goes on " % n * 3)[:40 + n]) for n in range(9)], "doc_id long, text string")
    found = []
    for runs in (2, 4, 7):
        monkeypatch.setattr(line_dedup, "RUNS_A_ROW", runs)
        found.append(sorted(line_dedup.signed_lines(lines).collect()))
    assert found[0] == found[1] == found[2] and len(found[0]) == 9
