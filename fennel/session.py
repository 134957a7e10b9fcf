"""Session defaults for fennel jobs.

Every job runs on any ``SparkSession``; :func:`get_session` only builds one with the
settings the jobs are designed around (UTC session time zone, adaptive execution with
skew-join splitting, no web UI). ``configure`` applies the same runtime settings to a
session someone else built, leaving cluster-level settings such as the checkpoint
folder alone.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply fennel's runtime SQL settings to an existing session."""
    for key, value in RUNTIME_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def get_session(app_name: str = "fennel", master: str | None = None,
                shuffle_partitions: int | None = None,
                extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with fennel's defaults.

    ``shuffle_partitions`` should be sized to the data: roughly input bytes / 128 MB for
    the largest shuffle of a job. ``extra`` passes further settings, e.g.
    ``{"spark.checkpoint.dir": "hdfs:///shared/ckpt"}``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in RUNTIME_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())
