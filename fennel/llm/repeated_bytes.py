"""Remove every byte covered by a long string that also starts earlier in the corpus.

A suffix array of a whole corpus fits no task, but equal strings need only meet each other.
Every string of 100 bytes is represented by the smallest hash among its runs of 24 bytes
(its anchor); equal strings have equal anchors. So the corpus falls apart into segments,
one for each stretch of strings with the same anchor, and only segments with the same
anchor are compared:

1. Segments with equal bytes: all but the first are covered, found by their hash. This is
   first done within each batch, so a passage in a large share of all documents arrives at
   the shuffle once per batch.
2. Different segments with the same anchor, as at the edges of a shared passage: their
   bytes are sorted by suffix in bounded chunks, and common prefixes of 100 bytes tell
   which strings start earlier elsewhere. Should an anchor have too many different segments
   for one task, their strings are compared by hash one by one instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fennel.llm.common import key_runs, written
from fennel.llm.suffix_sort import starts_earlier
from fennel.operators.relational import bounded_broadcast

LENGTH, GRAM = 100, 24
SLIDE = LENGTH - GRAM + 1
SIDE = (LENGTH - GRAM) // 2
CHUNK_BYTES = 4_000_000
SORT_BYTES = 1_000_000
MOST_SEGMENTS = 50_000
BROADCAST_ROWS = 300_000
BROADCAST_ANCHORS = 3_000_000  # of some 20 bytes
NO_ID = -(1 << 63)
_PRIME = 0x9E3779B97F4A7C15


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the 24 bytes from each position on (shorter by 23 than ``data``)."""
    h = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_PRIME))[data]
    power, eight, power_of_eight = _PRIME, h, 0
    for width in (1, 2, 4, 8):  # each step joins two neighbouring hashes
        if width == 8:
            eight, power_of_eight = h, power
        h = h[:-width] * np.uint64(power) + h[width:]
        power = power * power % (1 << 64)
    return _mix(h[:len(data) - GRAM + 1] * np.uint64(power_of_eight) + eight[16:])


def segments(data: np.ndarray, ends: np.ndarray) -> pd.DataFrame:
    """Stretches of 100-byte strings with one anchor; none crosses a document's end.

    ``begin`` and ``stop`` bound the bytes, ``middle`` is the anchor's place among them, and
    ``anchor`` and ``content`` are hashes.
    """
    none = pd.DataFrame({"begin": [], "stop": [], "middle": [], "anchor": [], "content": []}, dtype=np.int64)
    if len(data) < LENGTH:
        return none
    grams = gram_hashes(data)
    # The position in the low bits makes the leftmost of equal hashes the smallest. A text has
    # under 2 GB, so every position fits.
    bits = np.uint64(32)
    least = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= SLIDE:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(data) - LENGTH + 1], least[SLIDE - width:][:len(data) - LENGTH + 1])
    inside = np.ones(len(least), bool)
    for back in ends[:-1]:
        inside[max(0, back - LENGTH + 1):back] = False
    starts = np.flatnonzero(inside)
    if not len(starts):
        return none
    anchor = (least[starts] & np.uint64((1 << 32) - 1)).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (np.diff(starts) != 1)])
    begin, last, anchor = starts[new], starts[np.r_[new[1:] - 1, len(starts) - 1]], anchor[new]
    content = _mix((anchor - begin).astype(np.uint64) * np.uint64(1000) + (last - begin).astype(np.uint64))
    for k in range(0, LENGTH + SLIDE, GRAM):  # grams that together cover all bytes
        content = _mix(content * np.uint64(_PRIME) + grams[np.minimum(begin + k, last + LENGTH - GRAM)])
    return pd.DataFrame({"begin": begin, "stop": last + LENGTH, "middle": anchor - begin, "anchor": grams[anchor].view(np.int64),
                         "content": content.view(np.int64)})


def merged(begin: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted spans with overlapping and touching ones joined."""
    order = np.argsort(begin, kind="stable")
    begin, reach = begin[order], np.maximum.accumulate(stop[order])
    new = np.flatnonzero(np.r_[True, begin[1:] > reach[:-1]]) if len(begin) else np.zeros(0, np.int64)
    return begin[new], reach[np.r_[new[1:] - 1, len(begin) - 1]] if len(begin) else reach


def _find_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """First segments of each content, and (without an anchor) spans covered within a chunk."""
    for batch in batches:
        batch = batch.sort_values(["id", "tie"])
        raw = batch["text"].map(lambda t: t.encode("utf-8", "surrogatepass"))
        size = raw.str.len().to_numpy().astype(np.int64)
        for _, at in pd.Series(np.arange(len(batch))).groupby((np.cumsum(size) // CHUNK_BYTES)):
            ends = np.cumsum(size[at])
            found = segments(np.frombuffer(b"".join(raw.iloc[at]), np.uint8), ends)
            doc = np.searchsorted(ends, found["begin"].to_numpy(), side="right")
            offset = (ends - size[at])[doc] if len(doc) else 0
            found = found.assign(id=batch["id"].to_numpy()[at][doc], tie=batch["tie"].to_numpy()[at][doc],
                                 begin=found["begin"] - offset, stop=found["stop"] - offset)
            again = found.duplicated(["anchor", "content"])
            found["covered"] = again
            # Covered segments that touch become one span: they follow each other in a document.
            begin, stop, doc = (x[again.to_numpy()] for x in (found["begin"].to_numpy(), found["stop"].to_numpy(), doc))
            new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (begin[1:] > stop[:-1])]) if len(doc) else doc
            spans = found[again].iloc[new].assign(stop=stop[np.r_[new[1:] - 1, len(doc) - 1]] if len(doc) else stop)
            yield pd.concat([found[~again], spans], ignore_index=True)


def _read_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, tie, text, wanted in zip(batch["id"], batch["tie"], batch["text"], batch["wanted"]):
            data = text.encode("utf-8", "surrogatepass")
            for w in wanted:
                if not w["many"]:
                    rows.append((w["anchor"], doc_id, tie, w["begin"], w["middle"], data[w["begin"]:w["stop"]], False))
                    continue
                for i in range(w["begin"], w["stop"] - LENGTH + 1):
                    key = hashlib.blake2b(data[i:i + LENGTH], digest_size=8).digest()
                    rows.append((int.from_bytes(key, "little", signed=True), doc_id, tie, i, 0, b"", True))
        yield pd.DataFrame(rows, columns=["anchor", "id", "tie", "begin", "middle", "bytes", "many"])


def _may_match(rows: pd.DataFrame) -> np.ndarray:
    """Segments that agree with another one right before or right after the common anchor.

    A string of 100 bytes around an anchor of 24 takes at least 38 bytes from one side of it.
    """
    sides = [[b[m - SIDE:m] if m >= SIDE else None for b, m in zip(rows["bytes"], rows["middle"])],
             [b[m + GRAM:m + GRAM + SIDE] if len(b) >= m + GRAM + SIDE else None for b, m in zip(rows["bytes"], rows["middle"])]]
    out = np.zeros(len(rows), bool)
    for side in sides:
        keys = pd.DataFrame({"anchor": rows["anchor"].to_numpy(), "side": side})
        out |= keys.duplicated(keep=False).to_numpy() & keys["side"].notna().to_numpy()
    return out


def _sort_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spans of strings that start earlier in another segment with the same anchor."""
    for rows in key_runs(batches, "anchor"):
        rows = rows[_may_match(rows)]
        size = rows["bytes"].str.len().to_numpy()
        # Whole anchors go into one chunk of about SORT_BYTES.
        chunk = pd.Series(np.cumsum(size) // SORT_BYTES).groupby(rows["anchor"].to_numpy()).transform("min")
        for _, part in rows.groupby(chunk.to_numpy()):
            part = part.sort_values(["id", "tie", "begin"])
            size = part["bytes"].str.len().to_numpy()
            ends = np.cumsum(size)
            valid = np.ones(ends[-1], bool)
            for end in ends:
                valid[end - LENGTH + 1:end] = False
            covered = np.sort(starts_earlier(np.frombuffer(b"".join(part["bytes"]), np.uint8), valid, LENGTH))
            at = np.searchsorted(ends, covered, side="right")
            begin = part["begin"].to_numpy()[at] + covered - (ends - size)[at]
            new = np.flatnonzero(np.r_[True, (np.diff(at) != 0) | (np.diff(begin) != 1)]) if len(at) else at
            last = np.r_[new[1:] - 1, len(at) - 1] if len(at) else at
            yield pd.DataFrame({"id": part["id"].to_numpy()[at[new]], "tie": part["tie"].to_numpy()[at[new]],
                                "begin": begin[new], "stop": begin[last] + LENGTH})


def _merge_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        spans = [merged(np.array([s["begin"] for s in x]), np.array([s["stop"] for s in x])) for x in batch["spans"]]
        yield pd.DataFrame({"id": batch["id"], "tie": batch["tie"], "begins": [s[0] for s in spans],
                            "stops": [s[1] for s in spans]})


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, tie, text, begins, stops in zip(*(batch[c] for c in ("id", "tie", "text", "begins", "stops"))):
            data = text.encode("utf-8", "surrogatepass")
            kept = b"".join(data[a:b] for a, b in zip([0, *stops], [*begins, len(data)]))
            rows.append((doc_id, tie, len(data) - len(kept), len(begins), hashlib.sha256(kept).hexdigest(),
                         kept.decode("utf-8", "ignore")))
        yield pd.DataFrame(rows, columns=["id", "tie", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every row of ``docs`` (``doc_id``, ``text``) without repeated strings.

    Texts count as UTF-8 bytes, a null text as empty; a string never crosses documents. The
    first occurrence, by ``doc_id`` and place, stays. Rows without a ``doc_id`` come first, rows
    that share one are ordered by the hash of their text, and of equal rows the first stays.
    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and ``kept_text``, the
    remaining text (characters cut in half are left out), null where nothing was removed.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
                        F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("sha", F.sha2("text", 256)).withColumn(
        "tie", F.conv(F.substring("sha", 1, 7), 16, 10).cast("int"))
    rows = written(texts.groupBy("id", "tie", "sha").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).alias("n_bytes")),
                   "texts")
    long_texts = texts.where(F.octet_length("text") >= LENGTH).select("id", "tie", "text")
    if not rows.where("n > 1").isEmpty():
        long_texts = long_texts.dropDuplicates(["id", "tie"])
    place = "id long, tie int, begin long, stop long"
    within = written(long_texts.mapInPandas(_find_segments, place + ", middle int, anchor long, content long, covered boolean"), "segments")
    # Most anchors occur once; only the others go on.
    anchors = written(within.where("not covered").groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("content") < F.max("content")).alias("differs"))
        .where("n > 1").select("anchor", "differs", (F.col("n") > MOST_SEGMENTS).alias("many")), "anchors")
    same = Window.partitionBy("anchor").orderBy("content", "id", "tie", "begin")
    shared = within.where("not covered").join(bounded_broadcast(anchors, BROADCAST_ANCHORS), "anchor")
    judged = written(shared.withColumn("again", F.lag("content").over(same).eqNullSafe(F.col("content"))), "judged")
    wanted = written(judged.where("differs and not again").groupBy("id", "tie").agg(
        F.collect_list(F.struct("anchor", "begin", "stop", "middle", "many")).alias("wanted")), "wanted")
    read = written(long_texts.join(bounded_broadcast(wanted, BROADCAST_ROWS), ["id", "tie"]).mapInPandas(
        _read_segments, "anchor long, id long, tie int, begin long, middle int, bytes binary, many boolean"), "segment_bytes")
    sorted_out = (read.where("not many").repartition("anchor").sortWithinPartitions("anchor")
                  .select("anchor", "id", "tie", "begin", "middle", "bytes").mapInPandas(_sort_segments, place))
    earlier = Window.partitionBy("anchor").orderBy("id", "tie", "begin")
    one_by_one = read.where("many").select("id", "tie", "begin", (F.col("begin") + LENGTH).alias("stop"),
                                           (F.row_number().over(earlier) > 1).alias("again")).where("again").drop("again")
    spans = (within.where("covered").select("id", "tie", "begin", "stop")
             .unionByName(judged.where("again").select("id", "tie", "begin", "stop"))
             .unionByName(sorted_out).unionByName(one_by_one))
    spans = written(spans.groupBy("id", "tie").agg(F.collect_list(F.struct("begin", "stop")).alias("spans")).mapInPandas(
        _merge_spans, "id long, tie int, begins array<long>, stops array<long>"), "spans")
    cut = long_texts.join(bounded_broadcast(spans, BROADCAST_ROWS), ["id", "tie"]).mapInPandas(
        _cut, "id long, tie int, n_removed long, n_spans long, kept_sha256 string, kept_text string")
    first = F.col("copy") == 0
    gone = F.col("n_bytes") >= LENGTH
    return (rows.join(cut, ["id", "tie"], "left").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("n").cast("int") - 1)))
            .select(F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), F.col("n_bytes").cast("long").alias("n_bytes"),
                    F.when(first | ~gone, F.coalesce("n_removed", F.lit(0))).otherwise(F.col("n_bytes")).cast("long").alias("n_removed"),
                    F.when(first | ~gone, F.coalesce("n_spans", F.lit(0))).otherwise(1).cast("long").alias("n_spans"),
                    F.when(first | ~gone, F.coalesce("kept_sha256", "sha")).otherwise(F.sha2(F.lit(""), 256)).alias("kept_sha256"),
                    F.when(first | ~gone, F.col("kept_text")).otherwise(F.lit("")).alias("kept_text")))
