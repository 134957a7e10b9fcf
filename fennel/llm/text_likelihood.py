"""How likely whole texts are, under word frequencies and under a recurrent language model.

Words are counted over the whole corpus. The commonest get numbers, and a small gated
recurrent network learns to predict them, or that a rarer word comes; how likely each rarer
word then is follows from its count. Every task trains on its own documents from the same
starting weights, and the weights are averaged after each round, so training covers all
documents and nothing but the weights comes together in one place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fennel.llm import byte_words
from fennel.llm import gated_network as network
from fennel.llm.common import written

_TABLE = byte_words.byte_table(b" \t\n\v\f\r")
# Stands for the end of a text among the word hashes.
END = np.uint64(1)
# Words that make up at least one in so many tokens are looked up in memory (there can't be more
# of them than this), the counts of all others are joined.
COMMON = 2_000_000
# Counts of a task are passed on once it has so many different words.
COUNTS_HELD = 1_000_000
ROUNDS = 4
# The weights are averaged in pieces of so many numbers.
PIECE = 8192


def _hashed(texts: pd.Series) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Portions of the texts with the hashes of their words, ends included, and words per text."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts.fillna("")]
    for part in byte_words.portions(encoded):
        w = byte_words.words(encoded[part], _TABLE)
        yield part, np.insert(w.hashes, np.cumsum(w.counts), END), w.counts + 1


def _merged(values: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    value, place = np.unique(np.concatenate(values), return_inverse=True)
    return value, np.bincount(place, np.concatenate(times)).astype(np.int64)


def token_counts(docs: DataFrame) -> DataFrame:
    """``token`` (hash), ``n`` of every word of ``docs`` (``text``), and of the ends of texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values, times, held = [], [], 0
        for batch in batches:
            for _, hashes, _ in _hashed(batch["text"]):
                value, n = np.unique(hashes, return_counts=True)
                values.append(value)
                times.append(n)
                held += len(value)
                if held > COUNTS_HELD:
                    value, n = _merged(values, times)
                    values, times, held = [value], [n], len(value)
                    if held > COUNTS_HELD // 2:
                        yield pd.DataFrame({"token": value.view(np.int64), "n": n})
                        values, times, held = [], [], 0
        if values:
            value, n = _merged(values, times)
            yield pd.DataFrame({"token": value.view(np.int64), "n": n})

    return docs.select("text").mapInPandas(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _read(docs: DataFrame, tokens: np.ndarray, logs: np.ndarray, numbers: np.ndarray) -> DataFrame:
    """Every document as word numbers, with what the common words say and the hashes of the rest."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, hashes, size in _hashed(batch["text"]):
                at = np.minimum(np.searchsorted(tokens, hashes), len(tokens) - 1)
                known = tokens[at] == hashes if len(tokens) else np.zeros(len(hashes), bool)
                log = np.where(known, logs[at], 0) if len(tokens) else np.zeros(len(hashes))
                number = np.where(known, numbers[at], network.NUMBERED) if len(tokens) else np.full(len(hashes), network.NUMBERED)
                number[hashes == END] = 0
                other, start = number == network.NUMBERED, np.cumsum(size) - size
                cuts = start[1:]
                rest = np.split(hashes.view(np.int64)[~known], np.cumsum(np.add.reduceat(~known, start, dtype=np.int64))[:-1])
                yield pd.DataFrame({
                    "row": batch["row"].to_numpy()[part], "doc_id": batch["doc_id"].astype("Int64").array[part],
                    "held_out": batch["held_out"].to_numpy()[part], "n_tokens": size,
                    "n_known": np.add.reduceat(known, start, dtype=np.int64), "base": np.add.reduceat(log, start),
                    "n_other": np.add.reduceat(other, start, dtype=np.int64),
                    "other": np.add.reduceat(np.where(other, log, 0), start),
                    "numbers": [x.tobytes() for x in np.split(number.astype(np.uint16), cuts)], "rest": rest})

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "held_out", "text").mapInPandas(
        read, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, n_other long, "
              "other double, numbers binary, rest array<long>")


def _documents(batch: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint16) for x in batch["numbers"]]


def _trained(model: np.ndarray, documents: DataFrame) -> np.ndarray:
    """The average, weighted by tokens, of what each task makes of ``model`` with its documents."""
    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, tokens = model.copy(), 0
        for batch in batches:
            if len(batch):
                found = _documents(batch)
                network.learn(own, found)
                tokens += sum(map(len, found))
        if tokens:
            pieces = range(0, len(own), PIECE)
            yield pd.DataFrame({"piece": pieces, "tokens": tokens, "values": [own[i:i + PIECE].tobytes() for i in pieces]})

    def average(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, tokens = {}, {}
        for batch in batches:
            for piece, n, values in zip(batch["piece"], batch["tokens"], batch["values"]):
                total[piece] = total.get(piece, 0) + np.frombuffer(values, np.float32) * float(n)
                tokens[piece] = tokens.get(piece, 0) + n
        if total:
            yield pd.DataFrame({"piece": list(total), "values": [(total[p] / tokens[p]).astype(np.float32).tobytes() for p in total]})

    pieces = (documents.mapInPandas(train, "piece int, tokens long, values binary").repartition("piece")
              .mapInPandas(average, "piece int, values binary").collect())
    if not pieces:
        return model
    return np.concatenate([np.frombuffer(r["values"], np.float32) for r in sorted(pieces, key=lambda r: r["piece"])])


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text of ``docs`` (``doc_id``, ``text``, ``held_out``).

    Only rows whose ``held_out`` is false are learned from. Tokens are the runs of characters
    between ASCII blanks, A-Z read as a-z, and the end of each text. Returns ``doc_id, held_out,
    n_tokens, n_known`` (tokens that occur in the texts learned from), ``train_tokens`` (how many
    those have), ``base_score`` (from smoothed word frequencies alone) and ``score`` (from the
    recurrent model). A null or empty text is an end alone. Every row is scored by itself,
    whether its ``doc_id`` is repeated or null; without texts to learn from, all words are equally new.
    """
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    counts = written(token_counts(docs.where(~F.col("held_out"))), "token-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counts.where(F.col("n") * COMMON >= total).toPandas()
    tokens, n = common["token"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy(np.int64)
    order = np.argsort(tokens)
    tokens, n = tokens[order], n[order]

    mass = total + 0.5 * (distinct + 1)
    best = np.lexsort((tokens, -n, tokens != END))[:network.NUMBERED]
    numbers = np.full(len(n), network.NUMBERED)
    numbers[best] = np.arange(len(best))
    read = written(_read(docs, tokens, np.log10((n + 0.5) / mass), numbers), "numbered-texts")

    model = network.new_model(n[best], total - int(n[best].sum()))
    learned = read.where(~F.col("held_out"))
    for part in range(ROUNDS):
        model = _trained(model, learned.where(F.pmod(F.xxhash64("row"), F.lit(ROUNDS)) == part).select("numbers"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = network.log_likelihood(model, _documents(batch)) / math.log(10)
                yield batch.drop(columns="numbers").assign(network=found)

    columns = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, n_other long, other double"
    scored = read.drop("rest").mapInPandas(score, f"{columns}, network double")
    # A word outside the common ones is one in COMMON at most, so no key of this join is large
    # among the texts learned from; adaptive execution splits those that only others repeat.
    rest = (read.select("row", F.explode("rest").alias("token")).join(counts, "token", "left").groupBy("row").agg(
        F.count("n").alias("rest_known"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(mass))).alias("rest")))
    # Frequencies among the words without a number, which the network predicts together.
    others = total - int(n[best].sum()) + 0.5 * (distinct - len(best) + 1)
    rest_log = F.coalesce("rest", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rest_known", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"), (F.col("base") + rest_log).alias("base_score"),
        (F.col("network") + F.col("other") + rest_log + F.col("n_other") * math.log10(mass / others)).alias("score"))
