"""Rating sources: the movie catalogue lines, the rating log and delivered rating lines.

All readers declare their schema; nothing is inferred. Each validator returns the
accepted rows and a quarantine of rejected rows with a reason, so every input row is
accounted for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fennel.operators.relational import bounded_broadcast

CATALOGUE_BROADCAST_ROWS = 5_000_000

RATING_LOG_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

MOVIE_LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

RATING_DROP_SCHEMA = T.StructType([
    T.StructField("drop_id", T.LongType()),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

FACT_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "loaded_at", "title", "genres"]
FACT_KEY = ["user_id", "movie_id", "rating", "rated_at", "loaded_at"]

# White space stripped from both ends of a raw line (ASCII and Unicode separators).
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
_INTEGER = r"^-?[0-9]+$"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a declared schema (columns are selected and typed by name)."""
    return spark.read.schema(schema).parquet(path)


def strip_edges(col: Column) -> Column:
    return F.regexp_replace(col, _EDGE_SPACE, "")


def valid_star(rating: Column) -> Column:
    """True for 0.5, 1.0, ..., 5.0; false for other values and null."""
    doubled = rating * 2
    return F.coalesce(
        (rating >= 0.5) & (rating <= 5.0) & (doubled == F.floor(doubled)), F.lit(False))


def parse_movie_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``id::title::genres`` catalogue lines.

    Lines are stripped at both ends; empty lines are skipped. A line is cut at its first
    two ``::`` (the genre field keeps any later ``::``; a line with one ``::`` gets
    genres ''). Lines without ``::`` or with a non-integer id are rejected; of several
    accepted lines with one id the lowest ``line_no`` wins. Returns
    ``(catalogue[movie_id, title, genres, line_no], rejects[line_no, line, reason])``.
    """
    stripped = lines.select("line_no", "line", strip_edges(F.col("line")).alias("text"))
    parts = F.split(F.col("text"), "::", 3)
    cut = (stripped.where(F.length("text") > 0)
           .select("line_no", "line", "text", parts.alias("parts"))
           .select("line_no", "line",
                   F.col("parts")[0].alias("id_text"),
                   F.col("parts")[1].alias("title"),
                   F.coalesce(F.get(F.col("parts"), 2), F.lit("")).alias("genres"),
                   (F.size("parts") >= 2).alias("has_sep")))
    cut = cut.withColumn(
        "movie_id",
        F.when(F.col("id_text").rlike(_INTEGER), F.col("id_text").try_cast("bigint")))
    cut = cut.withColumn(
        "reason",
        F.when(~F.col("has_sep"), F.lit("no_separator"))
         .when(F.col("movie_id").isNull(), F.lit("bad_id")))
    accepted = cut.where(F.col("reason").isNull())
    # The first line of each id wins: one aggregation on a catalogue-sized table.
    winners = (accepted.groupBy("movie_id")
               .agg(F.min(F.struct("line_no", "title", "genres")).alias("w"))
               .select("movie_id", F.col("w.title").alias("title"),
                       F.col("w.genres").alias("genres"), F.col("w.line_no").alias("line_no")))
    repeated = (accepted.join(winners.select("movie_id", F.col("line_no").alias("win_no")),
                              "movie_id")
                .where(F.col("line_no") != F.col("win_no"))
                .select("line_no", "line", F.lit("repeated_id").alias("reason")))
    rejects = cut.where(F.col("reason").isNotNull()).select("line_no", "line", "reason") \
        .unionByName(repeated)
    return winners, rejects


def rejection_reason(log: DataFrame, catalogue_ids: DataFrame) -> DataFrame:
    """Attach the first failing validity reason to each rating log row (null when valid).

    ``catalogue_ids`` holds the accepted ``movie_id`` values of a written table; up to
    ``CATALOGUE_BROADCAST_ROWS`` of them are broadcast, so the log is not shuffled.
    """
    known = bounded_broadcast(catalogue_ids.select("movie_id", F.lit(True).alias("_known")), CATALOGUE_BROADCAST_ROWS)
    tagged = log.join(known, "movie_id", "left")
    reason = (F.when(F.col("rating").isNull(), F.lit("null_rating"))
              .when(~valid_star(F.col("rating")), F.lit("bad_rating"))
              .when(F.col("_known").isNull(), F.lit("unknown_movie")))
    return tagged.withColumn("reason", reason).drop("_known")


def validate_rating_log(log: DataFrame, catalogue: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the rating log into the distinct valid rows and a quarantine of invalid rows.

    Valid rows are de-duplicated on all five columns (re-delivered copies count once);
    re-ratings differ in time and stay separate. Valid rows come grouped by user, in order
    of time: later sums by user then meet few partial results, and written tables are small.
    Returns ``(valid, quarantine)``.
    """
    tagged = rejection_reason(log.select(*RATING_LOG_SCHEMA.fieldNames()),
                              catalogue.select("movie_id"))
    valid = tagged.where(F.col("reason").isNull()).drop("reason").repartition("user_id").dropDuplicates(
        FACT_KEY).sortWithinPartitions("user_id", "rated_at")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return valid, quarantine


def rating_fact(valid: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Join the catalogue into validated rating rows: the six-field rating fact (+ loaded_at)."""
    return (valid.join(catalogue.select("movie_id", "title", "genres"), "movie_id")
            .select("user_id", "movie_id", "rating",
                    F.timestamp_seconds("rated_at").alias("rated_at"),
                    "loaded_at", "title", "genres"))


def reject_counts(log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Rows of the rating log by first failing reason.

    Reasons in order: null_rating, bad_rating, unknown_movie, repeat (a further copy of
    a row equal in all columns), else ok. All five reasons are always listed.
    """
    tagged = rejection_reason(log.select(*RATING_LOG_SCHEMA.fieldNames()),
                              catalogue.select("movie_id"))
    # Copies are equal in every column, so they share a reason. An invalid reason comes
    # first and holds for every copy; among valid copies one is ok and the rest repeats.
    # Grouping on all columns spreads hot movies.
    groups = tagged.groupBy(*RATING_LOG_SCHEMA.fieldNames(), "reason").agg(F.count("*").alias("c"))
    valid = F.col("reason").isNull()
    per_reason = groups.select(
        F.explode(F.array(
            F.struct(F.coalesce("reason", F.lit("ok")).alias("reason"),
                     F.when(valid, F.lit(1)).otherwise(F.col("c")).alias("n")),
            F.struct(F.lit("repeat").alias("reason"),
                     F.when(valid, F.col("c") - 1).otherwise(F.lit(0)).alias("n")))).alias("r")
    ).select("r.*")
    totals = per_reason.groupBy("reason").agg(F.sum("n").cast("bigint").alias("n"))
    spark = log.sparkSession
    reasons = spark.createDataFrame(
        [(r, i) for i, r in enumerate(["null_rating", "bad_rating", "unknown_movie", "repeat", "ok"])],
        "reason string, ord int")
    out = reasons.join(totals, "reason", "left").select(
        "reason", "ord", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    # Five rows: the total is a one-row aggregate joined back.
    total = out.agg(F.sum("n").alias("total"))
    return (out.crossJoin(F.broadcast(total))
            .select("reason", "n", F.try_divide(F.col("n"), F.col("total")).alias("share"), "ord")
            .orderBy("ord").drop("ord"))
