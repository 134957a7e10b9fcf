"""Delivered rating lines: validation and an idempotent upsert into the current ratings.

The current-rating table holds one row per (user, movie). A candidate wins when it has
the latest ``rated_at``; ties prefer a delivered line over the log, then the higher
batch, then the higher line id, then the higher rating. Because the winner is a maximum
over an ordering key, merging is associative and idempotent: applying all pending
batches in one pass gives the same table as applying them one by one in batch order,
and re-applying a batch changes nothing.

State lives in a folder of versions, numbered by the last batch applied. A stopped job
restarts from the newest complete version and applies only later batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fennel import store
from fennel.sources.ratings import strip_edges, valid_star

_INT = r"^-?[0-9]+$"
_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"
CURRENT_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "source"]
# Validation outcomes of a delivered line, in the order the checks apply; 'ok' last.
OUTCOMES = ["empty", "field_count", "bad_user", "bad_movie", "bad_rating", "bad_time",
            "unknown_movie", "repeat", "ok"]


def parse_lines(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add the fields of each ``user::movie::rating::epoch`` line, or the ``reason`` why it is invalid.

    Lines (column ``line``) are stripped at both ends (``text``) first.
    """
    text = strip_edges(F.col("line"))
    f = [F.get(F.col("p"), i) for i in range(4)]
    known = catalogue.select("movie_id", F.lit(True).alias("_known"))
    t = lines.withColumn("text", text).withColumn("p", F.split("text", "::", -1)).select(
        *lines.columns, "text", "p",
        F.when(f[0].rlike(_INT), f[0].try_cast("bigint")).alias("user_id"),
        F.when(f[1].rlike(_INT), f[1].try_cast("bigint")).alias("movie_id"),
        F.when(f[2].rlike(_DECIMAL), f[2].try_cast("double")).alias("rating"),
        F.when(f[3].rlike(_INT), f[3].try_cast("bigint")).alias("epoch"))
    reason = (F.when(F.length("text") == 0, F.lit("empty"))
              .when(F.size("p") != 4, F.lit("field_count"))
              .when(F.col("user_id").isNull(), F.lit("bad_user"))
              .when(F.col("movie_id").isNull(), F.lit("bad_movie"))
              .when(F.col("rating").isNull() | ~valid_star(F.col("rating")), F.lit("bad_rating"))
              .when(F.col("epoch").isNull(), F.lit("bad_time"))
              .when(F.col("_known").isNull(), F.lit("unknown_movie")))
    return t.join(known, "movie_id", "left").withColumn("reason", reason).drop("p", "_known")


def validate_lines(drops: DataFrame, catalogue: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``user::movie::rating::epoch`` lines; return (valid lines, quarantine).

    Lines are stripped at both ends. Equal texts count once: the first delivery (lowest
    batch, then lowest line id) is kept and later copies are quarantined as 'repeat'.
    """
    t = parse_lines(drops, catalogue)
    # First delivery per text as a grouped minimum: partial aggregation absorbs a text
    # repeated by a large share of the lines, and the join back is a skew-splittable
    # shuffle join instead of a window holding every copy of one text in one task.
    firsts = t.groupBy("text").agg(F.min(F.struct("batch_no", "drop_id")).alias("_first"))
    t = (t.join(firsts, "text", "left")
         .withColumn("_later", ~F.struct("batch_no", "drop_id").eqNullSafe(F.col("_first"))))
    t = t.withColumn("reason", F.coalesce("reason", F.when(F.col("_later"), F.lit("repeat"))))
    valid = t.where(F.col("reason").isNull()).select(
        "user_id", "movie_id", "rating", F.timestamp_seconds("epoch").alias("rated_at"), "batch_no", "drop_id")
    quarantine = t.where(F.col("reason").isNotNull()).select("drop_id", "batch_no", "line", "reason")
    return valid, quarantine


def merge_current(current: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert valid lines into a current-rating table (one grouped maximum, no window)."""
    cur = current.select("user_id", "movie_id", "rating", "rated_at",
                         F.when(F.col("source") == "drop", 1).otherwise(0).alias("_is_drop"),
                         F.coalesce(F.col("batch_no"), F.lit(-1)).alias("batch_no"),
                         F.coalesce(F.col("drop_id"), F.lit(-1)).cast("bigint").alias("drop_id"))
    new = lines.select("user_id", "movie_id", "rating", "rated_at", F.lit(1).alias("_is_drop"),
                       "batch_no", F.col("drop_id").cast("bigint"))
    both = cur.unionByName(new)
    best = both.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("rated_at", "_is_drop", "batch_no", "drop_id", "rating")).alias("w"))
    return best.select("user_id", "movie_id", F.col("w.rating").alias("rating"), F.col("w.rated_at").alias("rated_at"),
                       F.when(F.col("w._is_drop") == 1, "drop").otherwise("log").alias("source"),
                       F.when(F.col("w._is_drop") == 1, F.col("w.batch_no")).alias("batch_no"),
                       F.when(F.col("w._is_drop") == 1, F.col("w.drop_id")).alias("drop_id"))


def initial_current(fact: DataFrame) -> DataFrame:
    """The current-rating table of the log alone."""
    empty = fact.sparkSession.createDataFrame(
        [], "user_id bigint, movie_id bigint, rating double, rated_at timestamp, batch_no int, drop_id bigint")
    start = fact.select("user_id", "movie_id", "rating", "rated_at", F.lit("log").alias("source"),
                        F.lit(None).cast("int").alias("batch_no"), F.lit(None).cast("bigint").alias("drop_id"))
    return merge_current(start, empty)


def upsert_batches(spark: SparkSession, state_dir: str, fact: DataFrame, valid_lines: DataFrame) -> DataFrame:
    """Bring the current-rating table in ``state_dir`` up to the newest delivered batch.

    Merges the newest complete version, the log as it is now and every batch newer than that
    version, and writes the result as a new version. The log is merged on every run: a winner
    is a maximum, so rows merged before change nothing and new ones count.
    """
    done = store.latest_version(spark, state_dir)
    last = done[0] if done else 0
    current = initial_current(fact)
    if done:
        current = current.unionByName(spark.read.parquet(done[1]))
    pending = valid_lines.where(F.col("batch_no") > last)
    newest = pending.agg(F.max("batch_no")).first()[0] or last
    target = store.new_version(state_dir, newest)
    merge_current(current, pending).write.parquet(target)
    return spark.read.parquet(target)


def outcome_counts(lines: DataFrame, valid: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Delivered lines per outcome (every outcome listed) with their share of all lines.

    Both inputs are reduced to per-outcome counts before anything is combined, so the
    final join and total touch only a handful of rows.
    """
    spark = lines.sparkSession
    per = (quarantine.groupBy("reason").agg(F.count("*").alias("n"))
           .unionByName(valid.agg(F.count("*").alias("n")).select(F.lit("ok").alias("reason"), "n")))
    order = spark.createDataFrame([(r, i) for i, r in enumerate(OUTCOMES)], "reason string, ord int")
    out = order.join(per, "reason", "left").select(
        "reason", "ord", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    total = lines.agg(F.count("*").alias("total"))
    # A one-row total attached to the nine outcome rows.
    return (out.crossJoin(F.broadcast(total))
            .select("reason", "n", F.try_divide(F.col("n"), F.col("total")).alias("share"), "ord")
            .orderBy("ord").drop("ord"))
