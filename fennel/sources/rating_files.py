"""Rating files: text without a header, one ``user::movie::rating::epoch`` line per rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fennel import store
from fennel.operators.relational import bounded_broadcast
from fennel.sources.drops import parse_lines

CATALOGUE_ROWS = 5_000_000


def import_files(spark: SparkSession, paths: str | list[str], catalogue: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ratings of all files below ``paths``, and the lines set aside.

    Each valid line gives one row, however often it is repeated, with the movie's title and
    genres from ``catalogue`` (``movie_id, title, genres``). Lines set aside keep their text, file
    and reason. The files are read once; both results come from what was written then.
    """
    lines = spark.read.text(paths).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"))
    movies = bounded_broadcast(catalogue.select("movie_id", "title", "genres"), CATALOGUE_ROWS)
    key = store.new_id()
    parsed = store.materialise(spark, "rating_files", key, lambda: parse_lines(lines, movies).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "valid").otherwise("aside")).drop("text"), partition_by=["outcome"])
    ratings = parsed.where("outcome = 'valid'").select("user_id", "movie_id", "rating", F.col("epoch").alias("rated_at")).join(movies, "movie_id")
    return (ratings.select("user_id", "movie_id", "rating", "rated_at", "title", "genres"),
            parsed.where("outcome = 'aside'").select("file", "line", "reason"))
