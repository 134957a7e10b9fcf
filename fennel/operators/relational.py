"""Relational helpers: size-checked broadcasts, tied top-k, numbered keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fennel.store import ensure_checkpoint_dir


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when its row count is known to be within ``max_rows``.

    Meant for written or checkpointed tables, whose count is cheap. Larger tables are
    returned unhinted and joined by shuffle (adaptive execution may still broadcast
    them at run time if they turn out small).
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def top_n_with_ties(df: DataFrame, order_col: str, n: int, descending: bool = True) -> DataFrame:
    """Rows whose ``order_col`` is at least (at most) the n-th best value: ties at the cut kept.

    The cut value is found with an ordered ``limit`` (a top-k per task, no full sort) and
    then applied as a filter, so no single task sees all rows.
    """
    ordered = F.col(order_col).desc() if descending else F.col(order_col).asc()
    cut = df.select(order_col).orderBy(ordered).limit(n).agg(
        (F.min if descending else F.max)(order_col).alias("_cut"))
    cond = F.col(order_col) >= F.col("_cut") if descending else F.col(order_col) <= F.col("_cut")
    return df.crossJoin(F.broadcast(cut)).where(cond).drop("_cut")


def ranked_top(df: DataFrame, n: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by a total ``order`` with a 1-based rank column.

    ``orderBy(...).limit(n)`` becomes a per-partition top-k followed by one small merge.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def numbered(rows: DataFrame, key: str) -> DataFrame:
    """``key, <key>_no``: every distinct key with a number from 0, without gaps.

    Numbers count on from partition to partition, so only one count per partition comes to
    the driver.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    keys = rows.select(key).where(F.col(key).isNotNull()).distinct().select(
        key, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")).checkpoint()
    counts = {r["_part"]: (r["n"], r["first"]) for r in keys.groupBy("_part").agg(
        F.count("*").alias("n"), F.min("_at").alias("first")).collect()}
    shifts, before = [], 0
    for part, (n, first) in sorted(counts.items()):
        shifts.append((part, before - first))
        before += n
    if before > 2**31 - 1:
        raise ValueError(f"more than 2^31 different values of {key}")
    return keys.join(F.broadcast(spark.createDataFrame(shifts, "_part int, _shift long")), "_part").select(
        key, (F.col("_at") + F.col("_shift")).cast("int").alias(f"{key}_no"))
