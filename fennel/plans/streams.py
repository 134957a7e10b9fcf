"""Streaming jobs over the rating log folder, run to completion with an available-now trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fennel import store
from fennel.plans.ratings import catalogue
from fennel.sources.ratings import FACT_COLUMNS
from fennel.streaming import ingest


def _paths(spark, folder) -> ingest.StreamPaths:
    return ingest.paths_under(store.state_path(spark, "stream", store.source_key(folder)))


def _run_ingest(spark, folder) -> ingest.StreamPaths:
    def run():
        paths = _paths(spark, folder)
        table = f"{folder}/rating_log.parquet"
        # The table is one file or a folder of part files.
        source, pattern = (table, None) if store.is_folder(spark, table) else (folder, "rating_log.parquet")
        fact_q, bad_q = ingest.ingest_stream(spark, source, catalogue(spark, folder), paths, file_glob=pattern)
        fact_q.awaitTermination()
        bad_q.awaitTermination()
        return paths
    return store.remember("stream_ingest", store.source_key(folder), run)


def stream_rating_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Rating fact built by the streaming ingest (equal to the batch load)."""
    paths = _run_ingest(spark, folder)
    return spark.read.parquet(paths.fact).select(*FACT_COLUMNS)


def stream_weekly_mean_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly mean rating maintained by a streaming aggregate over the ingested fact."""
    def run():
        paths = _run_ingest(spark, folder)
        schema = spark.read.parquet(paths.fact).schema
        ingest.weekly_stream(spark, paths, schema).awaitTermination()
        return paths
    paths = store.remember("stream_weekly", store.source_key(folder), run)
    return ingest.read_weekly(spark, paths).select("week", "n", "mean_rating")
