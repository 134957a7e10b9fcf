"""Structured Streaming ingest of the rating log and a running weekly mean.

``ingest_stream`` reads rating-log files as they land, validates rows against the
catalogue (a static table joined to the stream), drops re-delivered copies and appends
to the rating fact through Spark's file sink, whose commit log makes the output
exactly-once across stops and restarts. Invalid rows go to a quarantine sink.

De-duplication keys on all five columns and keeps every key it has seen. Files may arrive in
any order, so no watermark could expire keys without dropping rows or letting copies in.
The state therefore grows with the log, and RocksDB keeps it on the executors' disks, with
memory of a fixed size for each executor.

``weekly_stream`` reads the fact sink as a stream and keeps per-week counts and sums in
streaming state (no watermark: weeks are few and late rows must still count). Each
micro-batch writes the complete, small weekly table as a new snapshot; readers take the
newest complete one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fennel import store
from fennel.functions.timebuckets import week_of
from fennel.sources.ratings import FACT_KEY, RATING_LOG_SCHEMA, rejection_reason

STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Counting rows would look up every key once more.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass
class StreamPaths:
    """Folders of one ingest pipeline (all on shared storage)."""
    fact: str
    quarantine: str
    weekly: str
    checkpoints: str


def paths_under(root: str) -> StreamPaths:
    return StreamPaths(fact=f"{root}/fact", quarantine=f"{root}/quarantine", weekly=f"{root}/weekly",
                       checkpoints=f"{root}/checkpoints")


def rating_log_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RATING_LOG_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def ingest_stream(spark: SparkSession, source_dir: str, catalogue: DataFrame, paths: StreamPaths,
                  file_glob: str | None = None, max_files_per_trigger: int | None = None,
                  available_now: bool = True):
    """Start the fact and quarantine queries; returns the two StreamingQuery handles."""
    log = rating_log_stream(spark, source_dir, file_glob, max_files_per_trigger)
    tagged = rejection_reason(log, catalogue.select("movie_id"))
    cat = F.broadcast(catalogue.select("movie_id", "title", "genres"))
    valid = (tagged.where(F.col("reason").isNull()).drop("reason")
             .dropDuplicates(FACT_KEY)
             .join(cat, "movie_id")
             .select("user_id", "movie_id", "rating", F.timestamp_seconds("rated_at").alias("rated_at"),
                     "loaded_at", "title", "genres"))
    invalid = tagged.where(F.col("reason").isNotNull())

    def start(df: DataFrame, path: str, name: str):
        w = (df.writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", f"{paths.checkpoints}/{name}").outputMode("append"))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
        return w.start()

    # A query keeps the settings that it starts with, so the session gets its own back.
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    for name, value in STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        return start(valid, paths.fact, "fact"), start(invalid, paths.quarantine, "quarantine")
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def weekly_stream(spark: SparkSession, paths: StreamPaths, fact_schema, available_now: bool = True):
    """Start the weekly aggregate over the fact sink; returns the StreamingQuery."""
    facts = spark.readStream.schema(fact_schema).parquet(paths.fact)
    agg = facts.groupBy(week_of(F.col("rated_at")).alias("week")).agg(
        F.count("*").alias("n"), F.sum("rating").alias("rating_sum"))

    def write_snapshot(batch: DataFrame, batch_id: int):
        # A batch repeated after a stop is written again; equal snapshots do no harm.
        batch.select("week", "n", (F.col("rating_sum") / F.col("n")).alias("mean_rating")) \
            .coalesce(1).write.parquet(store.new_version(paths.weekly, batch_id))

    w = (agg.writeStream.outputMode("complete").foreachBatch(write_snapshot)
         .option("checkpointLocation", f"{paths.checkpoints}/weekly"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_weekly(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The newest complete weekly snapshot (empty table before the first batch)."""
    newest = store.latest_version(spark, paths.weekly)
    if newest is None:
        return spark.createDataFrame([], "week date, n bigint, mean_rating double")
    return spark.read.parquet(newest[1])
