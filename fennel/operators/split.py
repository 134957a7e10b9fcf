"""Exact, seeded, stratified splits that scale to very large strata.

The draw ranks rows inside each stratum by a seeded hash of the row and takes the
``ceil(p * n)`` lowest. A plain ``row_number`` over the stratum would put each stratum
in one task (a rating scale has ten values), so the last row to be drawn is looked for first:

1. count rows per (stratum, hash bucket) – a partial aggregate, a few thousand rows
   per stratum – and find, by a running sum over that small table, the bucket where the
   stratum's quota is reached and how many rows are still needed inside it;
2. rank only the rows of that one boundary bucket per stratum (about n / buckets rows);
3. compare every row with the last one drawn from its stratum.

The result is exactly ``ceil(p * n)`` rows per stratum, identical to a full ranking. Each
step hashes every row once, which is most of its work.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fennel.functions.hashing import hash_digits
from fennel.operators.relational import bounded_broadcast
from fennel.store import ensure_checkpoint_dir

BUCKET_DIGITS = 4  # leading hexadecimal digits of the hash: 65,536 buckets
MISSING_BROADCAST_ROWS = 2_000_000


def quantile_strata(df: DataFrame, col: str, n_breaks: int = 5, out: str = "stratum") -> DataFrame:
    """Add a stratum number from cutting ``col`` at its evenly spaced quantiles.

    Cut points are the continuous (type-7) quantiles 0, 1/(k-1), ..., 1 of the column,
    repeated cut points merged; bins are closed on the right and the lowest value falls
    in bin 1. Spark's exact ``percentile`` keeps a value->count map, which is small for a
    low-cardinality column such as a star rating. It gets each value once, with its count.
    """
    probs = [i / (n_breaks - 1) for i in range(n_breaks)]
    ensure_checkpoint_dir(df.sparkSession)
    cuts = df.groupBy(F.col(col).alias("_x")).agg(F.count("*").alias("_n")).agg(
        F.percentile("_x", F.array(*[F.lit(p) for p in probs]), F.col("_n")).alias("_cuts"))
    cuts = cuts.select(F.slice(F.array_distinct(F.array_sort("_cuts")), 2, n_breaks).alias("_upper")).checkpoint()
    x = F.col(col)
    stratum = F.lit(1)
    for i in range(n_breaks):
        stratum = stratum + F.when(F.get("_upper", F.lit(i)) < x, 1).otherwise(0)
    return (df.crossJoin(F.broadcast(cuts))
            .withColumn(out, F.when(x.isNotNull(), stratum).cast("int"))
            .drop("_upper"))


def exact_stratified_draw(df: DataFrame, strata: list[str], p: float | None, seed: int,
                          row_cols: list[str], out: str = "drawn", salt: str = "",
                          quota_rows: int | None = None) -> DataFrame:
    """Mark exactly ``ceil(p * n)`` rows of every stratum as drawn, chosen by the seed.

    ``row_cols`` must identify a row (add an occurrence number first when the table has
    repeated rows). A stratum of one row is always drawn (for p > 0). Strata with a null
    key form their own stratum. ``quota_rows`` replaces the proportional quota by a fixed
    count, min(quota_rows, n), for exact-size samples. ``salt`` separates draws that
    share a seed.
    """
    if quota_rows is None and (p is None or not 0.0 <= p <= 1.0):
        raise ValueError("p must be in [0, 1]")
    ensure_checkpoint_dir(df.sparkSession)
    keyed = df.withColumn("_hk", hash_digits(df, seed, salt, row_cols))
    bucket = F.substring("_hk", 1, BUCKET_DIGITS)
    counts = keyed.groupBy(*strata, bucket.alias("_b")).agg(F.count("*").alias("_c"))
    w_run = Window.partitionBy(*strata).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*strata)
    plan = (counts
            .withColumn("_cum", F.sum("_c").over(w_run))
            .withColumn("_n", F.sum("_c").over(w_all))
            .withColumn("_k", F.least(F.col("_n"), F.lit(int(quota_rows))).cast("long")
                        if quota_rows is not None else
                        F.ceil(F.col("_n") * F.lit(float(p)) - F.lit(1e-9)).cast("long"))
            .withColumn("_before", F.col("_cum") - F.col("_c")))
    named = [F.col(s).alias(f"_s{i}") for i, s in enumerate(strata)]
    same = [F.col(s).eqNullSafe(F.col(f"_s{i}")) for i, s in enumerate(strata)]
    # Per stratum: the boundary bucket, where the running count first reaches the quota. This
    # table and the next have one row per stratum, which bounds their size.
    boundary = (plan.where((F.col("_cum") >= F.col("_k")) & (F.col("_before") < F.col("_k")))
                .select(*named, F.col("_b").alias("_bb"), (F.col("_k") - F.col("_before")).alias("_need"))).checkpoint()
    order = F.struct("_hk", *row_cols)
    inside = keyed.join(F.broadcast(boundary), [*same, bucket.eqNullSafe(F.col("_bb"))]).select(
        *[f"_s{i}" for i in range(len(strata))], "_need", order.alias("_last"))
    place = F.row_number().over(Window.partitionBy(*[f"_s{i}" for i in range(len(strata))]).orderBy("_last"))
    last = (inside.withColumn("_i", place).groupBy(*[f"_s{i}" for i in range(len(strata))], "_last", "_need")
            .agg(F.min("_i").alias("_first"), F.count("*").alias("_copies"))
            .where("_need between _first and _first + _copies - 1")
            .withColumn("_taken", F.col("_need") - F.col("_first") + 1).drop("_need", "_first")).checkpoint()
    marked = keyed.join(F.broadcast(last), same, "left")
    before, tied = F.col("_hk") < F.col("_last._hk"), F.col("_hk") == F.col("_last._hk")
    result = marked.withColumn(out, F.coalesce(before | (tied & (order <= F.col("_last"))), F.lit(False)))
    if not last.where("_taken < _copies").isEmpty():
        # Equal rows on both sides of the quota are told apart by counting them.
        equal = F.coalesce(order == F.col("_last"), F.lit(False))
        result = result.where(~equal).unionByName(result.where(equal).withColumn(
            out, F.row_number().over(Window.partitionBy(*strata).orderBy("_hk")) <= F.col("_taken")))
    return result.select(*df.columns, out)


def approx_stratified_draw(df: DataFrame, p: float, seed: int, row_cols: list[str],
                           out: str = "drawn", salt: str = "") -> DataFrame:
    """Independent Bernoulli(p) draw per row from a seeded hash; no per-stratum counts.

    Every stratum's drawn count is binomial(n, p), so it is within a few standard
    deviations of p * n without any shuffle at all.
    """
    from fennel.functions.hashing import uniform
    return df.withColumn(out, uniform(df, seed, salt, row_cols) < F.lit(float(p)))


def with_occurrence(df: DataFrame, cols: list[str], out: str = "occurrence") -> DataFrame:
    """Number the copies of rows that are equal in ``cols`` (1, 2, ...).

    Copies are interchangeable, so any order among them gives the same multiset; this
    makes a table without a key usable by content-hash draws. Copies are numbered inside
    each input partition first, so a row repeated by a large share of the table is spread
    over as many tasks as there are input partitions; the per-partition offsets come from
    a grouped count with at most one row per (group, partition).
    """
    tagged = df.withColumn("_pid", F.spark_partition_id())
    local = tagged.withColumn(
        "_i", F.row_number().over(Window.partitionBy(*cols, "_pid").orderBy(F.lit(1))))
    counts = tagged.groupBy(*cols, "_pid").agg(F.count("*").alias("_c"))
    offsets = counts.withColumn(
        "_off", F.sum("_c").over(Window.partitionBy(*cols).orderBy("_pid")
                                 .rowsBetween(Window.unboundedPreceding, -1))).drop("_c")
    keys = [*cols, "_pid"]
    offsets = offsets.select(*[F.col(k).alias(f"_o{i}") for i, k in enumerate(keys)], "_off")
    joined = local.join(offsets, [F.col(k).eqNullSafe(F.col(f"_o{i}")) for i, k in enumerate(keys)])
    joined = joined.drop(*[f"_o{i}" for i in range(len(keys))])
    return (joined.withColumn(out, (F.coalesce("_off", F.lit(0)) + F.col("_i")).cast("int"))
            .drop("_pid", "_i", "_off"))


def leak_free_sides(df: DataFrame, drawn: str, keys: list[str], checked_side: str,
                    reference_side: str, fallback_side: str, check_drawn: bool = True) -> DataFrame:
    """Assign sides after a draw so every key of the checked rows occurs among reference rows.

    With ``check_drawn`` the drawn rows are checked against the not-drawn rows (a
    hold-out: drawn rows become ``checked_side`` when all their ``keys`` occur among the
    rest); otherwise the not-drawn rows are checked against the drawn ones (a train/test
    split). Checked rows failing the test get ``fallback_side``; reference rows get
    ``reference_side``. Only the key values without any reference row are joined back, and
    only to the checked rows, so as a rule no row is shuffled.
    """
    is_checked = F.col(drawn) if check_drawn else ~F.col(drawn)
    checked, all_in = df.where(is_checked), F.lit(True)
    ensure_checkpoint_dir(df.sparkSession)
    for i, k in enumerate(keys):
        missing = df.groupBy(k).agg(F.every(is_checked).alias(f"_missing{i}")).where(f"_missing{i}").checkpoint()
        checked = checked.join(bounded_broadcast(missing, MISSING_BROADCAST_ROWS), k, "left")
        all_in = all_in & F.col(k).isNotNull() & F.col(f"_missing{i}").isNull()
    side = F.when(all_in, F.lit(checked_side)).otherwise(F.lit(fallback_side))
    return df.where(~is_checked).withColumn("side", F.lit(reference_side)).unionByName(
        checked.select(*df.columns, side.alias("side")))
