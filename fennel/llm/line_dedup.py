"""Remove lines that repeat, exactly or nearly, anywhere in the corpus.

Lines are compared by their runs of eight characters, one from every position. All runs
sign the line with 32 minimum hashes, and lines that share one of eight bands of four are
candidates: of pairs with similarity 0.8, 98 in 100 are. Bands only form groups. Within a
connected group all pairs count, compared exactly on their full sets of runs; a large group
is dealt into blocks, and every pair of blocks is a row of its own. Most pairs of a large
group are far apart, which a few bits of each line prove before its set is looked at. Matches
are joined by union-find, and one line of each component stays.

Only DataFrame functions are used. Runs become rows, so that hashing and the grouped
minimum are generated code, and equal lines are merged before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fennel.llm.common import written
from fennel.llm.components import connected_components
from fennel.operators.relational import bounded_broadcast

SIMILARITY = 0.8
RUN = 8
BANDS, ROWS = 8, 4
RUNS_A_ROW = 4  # neighbouring runs are hashed and compared in one row
# Shorter lines are headings and set phrases, which different texts share by right.
LEAST_CHARACTERS = 30
# A block of a candidate group holds about so many lines and characters at most.
BLOCK_LINES, BLOCK_CHARACTERS = 500, 500_000
# In groups of more lines than this, bits tell most pairs apart: so many words of 64.
FEW_LINES, WORDS = 8, 8
BROADCAST_ROWS = 400_000
BROADCAST_HASHES = 2_000_000  # rows of one 64-bit number each


def _minimum_hashes(runs: list[str], others: list[str]) -> list[Column]:
    """``BANDS * ROWS`` minima of hashes (two for each run of a row), each under another order of the runs.

    The leading bits decide a minimum, so each turn of a hash by a byte is a new order, and
    the largest value is the smallest of the reverse order.
    """
    turned = [[F.shiftleft(h, k).bitwiseOR(F.shiftrightunsigned(h, 64 - k)) if k else F.col(h) for h in hashes]
              for hashes in (runs, others) for k in range(0, 64, 8)]
    return [of_all(of_row(*h)) for of_all, of_row in ((F.min, F.least), (F.max, F.greatest)) for h in turned][:BANDS * ROWS]


def numbered_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, at, line`` of every line long enough to be compared."""
    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
            .where(F.length("line") >= LEAST_CHARACTERS))


def signed_lines(docs: DataFrame) -> DataFrame:
    """One row per different line: ``node`` (its hash), smallest ``doc_id``, number, band keys."""
    # Four bytes a character, so that a run is found without counting through the line.
    lines = numbered_lines(docs).select("doc_id", F.xxhash64("line").alias("node"), F.encode("line", "UTF-32").alias("codes"))
    i, last = F.col("i"), (F.length("codes") / 4).cast("int") - RUN
    names, others = ([f"{name}{k}" for k in range(RUNS_A_ROW)] for name in ("run", "other"))
    # Past the end the last run counts again, which changes no minimum.
    runs = (lines.select("doc_id", "node", "codes", last.alias("last"),
                         F.explode(F.sequence(F.lit(0), last, F.lit(RUNS_A_ROW))).alias("i"))
            .select("doc_id", "node", (i == 0).cast("int").alias("begins"),
                    *[F.xxhash64(F.substring("codes", 4 * F.least(i + k, "last") + 1, F.lit(4 * RUN))).alias(name)
                      for k, name in enumerate(names)])
            .select("*", *[F.xxhash64(run).alias(other) for run, other in zip(names, others)]))
    least = [m.alias(f"m{k}") for k, m in enumerate(_minimum_hashes(names, others))]
    merged = runs.groupBy("node").agg(F.min("doc_id").alias("first_doc"), F.sum("begins").alias("n"), *least)
    keys = [F.xxhash64(F.lit(b), *[f"m{b * ROWS + r}" for r in range(ROWS)]) for b in range(BANDS)]
    return merged.select("node", "first_doc", "n", F.array(*keys).alias("keys"))


def _run_set(line: Column) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(
        line, F.lit(r"(?s)(?=(.{%d}))." % RUN), F.lit(1)), lambda run: F.xxhash64(run)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _parities(runs: Column) -> Column:
    """Bits dealt to the runs by their hashes: each is set if an odd number of ``runs`` has it."""
    def word(w: Column) -> Column:
        def turn(bits: Column, run: Column) -> Column:
            bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(run, 8).bitwiseAND(63).cast("int"))
            return F.when(run.bitwiseAND(WORDS - 1) == w, bits.bitwiseXOR(bit)).otherwise(bits)

        return F.aggregate(runs, F.lit(0).cast("long"), turn)

    return F.transform(F.sequence(F.lit(0), F.lit(WORDS - 1)), word)


def _similar(a: Column, b: Column) -> Column:
    """Whether two lines (``runs``, and ``parities`` or null) have the least similarity."""
    x, y = F.size(a["runs"]), F.size(b["runs"])
    # Sets whose sizes differ by more than the similarity allows need no closer look.
    close = F.least(x, y) >= SIMILARITY * F.greatest(x, y)
    # A bit differs only if a run is in one set alone, and similar sets have few of those.
    words = [F.bit_count(F.get(a["parities"], F.lit(w)).bitwiseXOR(F.get(b["parities"], F.lit(w)))) for w in range(WORDS)]
    near = F.coalesce(sum(words[1:], words[0]) * (1 + SIMILARITY) <= (1 - SIMILARITY) * (x + y) + 1e-6, F.lit(True))
    # Shared / (a + b - shared) >= similarity, with the intersection written once.
    return close & near & (F.size(F.array_intersect(a["runs"], b["runs"])) * (1 + SIMILARITY) >= SIMILARITY * (x + y))


def _clusters(sets: Column) -> Column:
    """Connected clusters of similar sets, as arrays of their places in ``sets``.

    Each set joins all clusters that have a member similar to it, and so makes them one.
    """
    def add(clusters: Column, i: Column) -> Column:
        judged = F.transform(clusters, lambda c: F.struct(
            c.alias("places"), F.exists(c, lambda j: _similar(F.get(sets, i), F.get(sets, j))).alias("joins")))
        def join(found: Column) -> Column:
            joined = F.filter(found, lambda c: c["joins"])["places"]
            # A set that connects clusters resembles many, so later ones meet it first.
            cluster = F.when(F.size(joined) > 1, F.concat(F.array(i), F.flatten(joined))).otherwise(
                F.concat(F.flatten(joined), F.array(i)))
            return F.concat(F.filter(found, lambda c: ~c["joins"])["places"], F.array(cluster))

        return _once(judged, join)

    return F.aggregate(F.sequence(F.lit(0), F.size(sets) - 1), F.array().cast("array<array<int>>"), add)


def _texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, line`` for ``nodes`` (``node``, ``first_doc``), from the documents that hold them."""
    nodes = written(nodes, "wanted_lines")
    holders = written(nodes.select(F.col("first_doc").alias("id")).distinct(), "holders")
    lines = numbered_lines(docs.join(bounded_broadcast(holders, BROADCAST_HASHES), F.expr("doc_id <=> id"), "left_semi"))
    return (lines.select(F.xxhash64("line").alias("node"), "line")
            .join(bounded_broadcast(nodes.select("node"), BROADCAST_HASHES), "node", "left_semi").dropDuplicates(["node"]))


def similar_lines(docs: DataFrame, signed: DataFrame) -> DataFrame:
    """``node, component`` of lines with a near duplicate of other text."""
    keys = signed.select("node", F.explode("keys").alias("band"))
    shared = written(keys.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("n"))
                     .where("n > 1"), "bands")
    # Most shared bands hold two lines, which need no join to be linked.
    members = keys.join(bounded_broadcast(shared.where("n > 2"), BROADCAST_ROWS), "band")
    others = members.select(F.explode(F.array(F.struct(F.col("low").alias("a"), F.col("node").alias("b")),
                                              F.struct(F.col("node").alias("a"), F.col("high").alias("b")))).alias("l"))
    links = (shared.where("n = 2").select(F.col("low").alias("a"), F.col("high").alias("b"))
             .unionByName(members.where("node != low").select(F.col("low").alias("a"), F.col("node").alias("b"))))
    groups = written(connected_components(links), "line_groups")
    texts = written(_texts(docs, signed.select("node", "first_doc").join(groups, "node")).join(groups, "node"), "group_lines")
    blocks = texts.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_LINES), F.ceil(F.sum(F.length("line")) / BLOCK_CHARACTERS)).cast("int").alias("blocks"))
    block, other = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"), F.col("other")
    # A few bytes of text take long to compare, so tasks must not be merged by their size.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The pairs within a block are compared wherever it meets another one.
    cells = (texts.join(blocks, "component").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .where((other != F.col("block")) | (F.col("blocks") == 1))
             .select("component", F.least("block", other).alias("low"), F.greatest("block", other).alias("high"), "node", "line")
             .repartition(tasks, "component", "low", "high").groupBy("component", "low", "high")
             .agg(F.collect_list(F.struct("node", "line")).alias("lines")).where(F.size("lines") > 1))
    sets = F.transform("lines", lambda x: _once(_run_set(x["line"]), lambda runs: F.struct(
        runs.alias("runs"), F.when(F.size("lines") > FEW_LINES, _parities(runs)).alias("parities"))))
    clusters = _once(sets, _clusters)
    linked = (cells.select(F.col("lines.node").alias("nodes"), F.explode(clusters).alias("places")).where(F.size("places") > 1)
              .select(F.transform("places", lambda i: F.get("nodes", i)).alias("nodes"))
              .select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b")))
    return connected_components(linked)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, removed``: the numbers of the lines each document loses.

    The first line of a component stays, by ``doc_id`` and then by its place. Rows that share
    a ``doc_id`` are told apart by the hash of their text.
    """
    signed = written(signed_lines(docs), "signed_lines")
    near = similar_lines(docs, signed)
    nodes = written(signed.select("node", "first_doc", "n").join(near, "node", "left")
                    .where("n > 1 or component is not null").withColumn("component", F.coalesce("component", "node")), "repeats")
    keeps = nodes.groupBy("component").agg(F.min("first_doc").alias("keeps"))
    nodes = written(nodes.join(keeps, "component").select("node", "component", "keeps"), "components")
    places = written(numbered_lines(docs).select("doc_id", "text_hash", "at", F.xxhash64("line").alias("node"))
                     .join(bounded_broadcast(nodes, BROADCAST_ROWS), "node"), "places")
    place = F.struct("text_hash", "at")
    stays = written(places.where(F.col("doc_id").eqNullSafe(F.col("keeps"))).groupBy("component")
                    .agg(F.min(place).alias("stays")), "stays")
    return (places.join(bounded_broadcast(stays, BROADCAST_ROWS), "component")
            .where(~F.col("doc_id").eqNullSafe(F.col("keeps")) | (place != F.col("stays")))
            .groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("removed")))


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with each repeated line kept once; adds ``n_lines_removed``.

    All columns stay, ``text`` without the removed lines. A document that loses every line
    with a word in it is left out, since all of its text stays elsewhere; null and empty texts
    are unchanged. Lines under ``LEAST_CHARACTERS`` are never removed.
    """
    removed = written(repeated_lines(docs), "removed_lines").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("removed").alias("_removed"))
    removed = bounded_broadcast(removed, BROADCAST_ROWS)
    joined = docs.join(removed, docs["doc_id"].eqNullSafe(removed["_id"])
                       & (F.xxhash64(docs["text"]) == removed["_hash"]), "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_removed", i)), "\n")
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(kept)
    out = joined.withColumn("text", text).withColumn("n_lines_removed", F.when(F.col("_removed").isNull(), 0).otherwise(F.size("_removed")))
    return (out.where(F.col("_removed").isNull() | F.col("text").rlike(r"\S"))
            .select(*[c for c in docs.columns if c != "n_lines_removed"], "n_lines_removed"))
