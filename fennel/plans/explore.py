"""Descriptive jobs over the rating fact: shape, scale use, activity, time trends, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fennel import store
from fennel.functions.timebuckets import week_of
from fennel.operators import stats
from fennel.operators.relational import top_n_with_ties
from fennel.operators.split import approx_stratified_draw, exact_stratified_draw, leak_free_sides, quantile_strata
from fennel.plans.ratings import catalogue, fact
from fennel.sources.ratings import FACT_COLUMNS, FACT_KEY

QUANTILE_PROBS = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]


def rating_shape_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct raters, movies, rater-movie pairs and genre strings of the fact."""
    f = fact(spark, folder)
    return f.agg(F.count("*").alias("n_rows"), F.count_distinct("user_id").alias("n_users"),
                 F.count_distinct("movie_id").alias("n_movies"),
                 F.count_distinct("user_id", "movie_id").alias("n_pairs"),
                 F.count_distinct("genres").alias("n_genres"))


def rating_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per star value and their share of all rows."""
    counts = fact(spark, folder).groupBy("rating").agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n").alias("_t"))
    return counts.crossJoin(F.broadcast(total)).select(
        "rating", "n", (F.col("n") / F.col("_t")).alias("share")).orderBy("rating")


def _movie_counts(spark, folder) -> DataFrame:
    return fact(spark, folder).groupBy("movie_id").agg(F.count("*").alias("n"))


def _user_counts(spark, folder) -> DataFrame:
    return fact(spark, folder).groupBy("user_id").agg(F.count("*").alias("n"))


def most_rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The five most-rated movies, keeping all movies tied with the fifth."""
    top = top_n_with_ties(_movie_counts(spark, folder), "n", 5)
    return (top.join(F.broadcast(catalogue(spark, folder).select("movie_id", "title")), "movie_id", "left")
            .select("movie_id", "title", "n").orderBy(F.desc("n"), "movie_id"))


def weekly_mean_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating and row count per nearest-Sunday week."""
    return (fact(spark, folder).groupBy(week_of(F.col("rated_at")).alias("week"))
            .agg(F.avg("rating").alias("mean_rating"), F.count("*").alias("n")).orderBy("week"))


def user_activity_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings, distinct raters, distinct movies and mean rating per calendar year (UTC).

    Sizes the time-bucket effects: how many raters each year holds and how the mean drifts.
    The year comes from whole UTC days, so it does not depend on the session time zone.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("rated_at")) / 86400).cast("int"))
    return (fact(spark, folder).groupBy(F.year(day).alias("year"))
            .agg(F.count("*").alias("n_ratings"), F.count_distinct("user_id").alias("n_users"),
                 F.count_distinct("movie_id").alias("n_movies"), F.avg("rating").alias("mean_rating"))
            .orderBy("year"))


def weekly_trend_smooth(spark: SparkSession, folder: str) -> DataFrame:
    """LOESS trend (span 0.75, degree 2) of the weekly mean at 80 evenly spaced weeks."""
    weeks = weekly_mean_rating(spark, folder).select(
        F.unix_date("week").cast("double").alias("day"), "mean_rating")
    return stats.loess_quadratic(weeks, "day", "mean_rating", 80, 0.75).select(
        "i", F.col("x0").alias("x0_day"), "trend").orderBy("i")


def genre_mean_sd_bounds(spark: SparkSession, folder: str, threshold: float | None = None) -> DataFrame:
    """Mean, sample sd and mean +- sd per genre string with more than ``threshold`` rows.

    Default threshold: 0.5 % of the fact's rows.
    """
    f = fact(spark, folder)
    g = f.groupBy("genres").agg(F.count("*").alias("n"), F.avg("rating").alias("mean"),
                                F.stddev_samp("rating").alias("sd"))
    if threshold is None:
        cut = f.agg((F.count("*") * F.lit(0.005)).alias("_t"))
        g = g.crossJoin(F.broadcast(cut)).where(F.col("n") > F.col("_t")).drop("_t")
    else:
        g = g.where(F.col("n") > F.lit(threshold))
    return g.select("genres", "n", "mean", "sd", (F.col("mean") - F.col("sd")).alias("lower"),
                    (F.col("mean") + F.col("sd")).alias("upper"))


def ratings_per_movie_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Movies by rating count, bins of width 20 over 0..1000."""
    return stats.width_histogram(_movie_counts(spark, folder), "n", 20, 0, 1000, "movies").orderBy("bin_center")


def ratings_per_user_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Users by rating count, bins of width 20 over 0..1000."""
    return stats.width_histogram(_user_counts(spark, folder), "n", 20, 0, 1000, "users").orderBy("bin_center")


def log_count_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty-bin histograms of log10 rows per movie and per user."""
    movies = _movie_counts(spark, folder).select(F.lit("movie").alias("entity"), F.log10("n").alias("x"))
    users = _user_counts(spark, folder).select(F.lit("user").alias("entity"), F.log10("n").alias("x"))
    h = stats.equal_bins(movies.unionByName(users), ["entity"], "x", 30)
    return h.select("entity", "bin", F.col("center").alias("center_log10"),
                    F.col("n").alias("keys")).orderBy("entity", "bin")


def dev_sample_ratings(spark: SparkSession, folder: str, n: int = 100_000, seed: int = 1) -> DataFrame:
    """Exactly min(n, rows) fact rows drawn uniformly without replacement by the seed."""
    f = fact(spark, folder).select(*FACT_COLUMNS).withColumn("_all", F.lit(1))
    drawn = exact_stratified_draw(f, ["_all"], None, seed, FACT_KEY, salt="dev_sample", quota_rows=n)
    return drawn.where("drawn").select(*FACT_COLUMNS)


def approx_distinct_raters(spark: SparkSession, folder: str, log_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct raters per movie and over all movies.

    Sketches keep small sets as they are, so small counts are exact; with 2^14 buckets large
    ones are off by about 1 %. The overall row merges the movies' sketches.
    """
    sketches = fact(spark, folder).groupBy("movie_id").agg(F.hll_sketch_agg("user_id", log_buckets).alias("s"))
    per_movie = sketches.select("movie_id", F.hll_sketch_estimate("s").alias("raters"))
    overall = sketches.agg(F.hll_union_agg("s").alias("s")).where("s is not null").select(
        F.lit(None).cast("bigint").alias("movie_id"), F.hll_sketch_estimate("s").alias("raters"))
    return per_movie.unionByName(overall)


def approx_activity_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of rows per user and per movie (rank error well below 1 %)."""
    parts = []
    for entity, counts in (("user", _user_counts(spark, folder)), ("movie", _movie_counts(spark, folder))):
        q = counts.agg(F.percentile_approx("n", QUANTILE_PROBS, accuracy).alias("v"))
        parts.append(q.select(F.lit(entity).alias("entity"), F.posexplode("v").alias("k", "value")))
    qs = F.array(*[F.lit(p) for p in QUANTILE_PROBS])
    out = parts[0].unionByName(parts[1])
    return out.select("entity", qs[F.col("k")].alias("q"), F.col("value").cast("bigint").alias("value"))


def approx_stratified_split(spark: SparkSession, folder: str, p: float = 0.1, seed: int = 1) -> DataFrame:
    """Bernoulli(p) hold-out per row with leak-free validation; no per-stratum counting."""
    f = quantile_strata(fact(spark, folder), "rating")
    drawn = approx_stratified_draw(f, p, seed, FACT_KEY, salt="approx_holdout")
    sided = leak_free_sides(drawn, "drawn", ["user_id", "movie_id"], checked_side="validation",
                            reference_side="main", fallback_side="main")
    return sided.select(*FACT_COLUMNS, "side")
