"""Score the additive-effects model year by year, each time fitted on earlier years only.

All cut-off years are fitted in one plan: a row carries one residual per year that it is
trained on or scored in, so each effect is one grouped aggregate whatever the number of years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fennel.operators.effects import Stage
from fennel.operators.relational import bounded_broadcast
from fennel.store import ensure_checkpoint_dir

BROADCAST_ROWS = 1_000_000


def yearly_errors(rows: DataFrame, stages: tuple[Stage, ...], penalty: float = 5.0,
                  bounds: tuple[float, float] = (0.0, 5.0)) -> DataFrame:
    """Error of each calendar year's ratings (``year``, ``rating`` and the stages' keys) but the first.

    An effect whose key has no earlier row counts as 0, and predictions are kept within
    ``bounds``. Returns ``year, n_train, n_scored, rmse_mean, rmse_model`` and, for each stage,
    ``n_new_<stage>``: scored rows whose key is new that year.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    years = sorted(r[0] for r in rows.select("year").where("year is not null").distinct().collect())[1:]
    keys = list(dict.fromkeys(s.key for s in stages))
    if not years:
        new = [F.lit(0).cast("long").alias(f"n_new_{s.name}") for s in stages]
        return rows.where(F.lit(False)).select("year", F.lit(0).cast("long").alias("n_train"), F.lit(0).cast("long").alias("n_scored"),
                                               F.lit(0.0).alias("rmse_mean"), F.lit(0.0).alias("rmse_model"), *new)

    def own(column: str):
        """The value for the year that a row is scored in."""
        return F.coalesce(*[F.when(F.col("year") == y, F.col(f"{column}_{y}")) for y in years])

    earlier = {y: F.col("year") < y for y in years}
    means = rows.agg(*[F.avg(F.when(earlier[y], F.col("rating"))).alias(f"mean_{y}") for y in years],
                     *[F.count_if(earlier[y]).alias(f"n_{y}") for y in years]).checkpoint()
    work = rows.select("year", "rating", *keys).crossJoin(F.broadcast(means)).select(
        "year", "rating", *keys, own("n").alias("n_train"), own("mean").alias("mean"),
        *[F.when(F.col("year") <= y, F.col("rating") - F.col(f"mean_{y}")).alias(f"r_{y}") for y in years])
    flags = []
    for stage in stages:
        sums = work.groupBy(stage.key).agg(
            *[F.sum(F.when(earlier[y], F.col(f"r_{y}"))).alias(f"s_{y}") for y in years],
            *[F.count_if(earlier[y]).alias(f"n_{y}") for y in years])
        effect = sums.select(stage.key, *[F.when(F.col(f"n_{y}") > 0, F.col(f"s_{y}") / (F.col(f"n_{y}") + penalty)).alias(f"b_{y}")
                                          for y in years]).checkpoint()
        flag = f"new_{stage.name}"
        work = work.join(bounded_broadcast(effect, BROADCAST_ROWS), stage.key, "left").select(
            "year", "rating", *keys, "n_train", "mean", *flags, own("b").isNull().alias(flag),
            *[(F.col(f"r_{y}") - F.coalesce(f"b_{y}", F.lit(0.0))).alias(f"r_{y}") for y in years])
        flags.append(flag)
    predicted = F.greatest(F.least(F.col("rating") - own("r"), F.lit(bounds[1])), F.lit(bounds[0]))
    scored = work.where(F.col("year").isin(years)).withColumn("error", F.col("rating") - predicted)
    return scored.groupBy("year").agg(
        F.first("n_train").alias("n_train"), F.count("*").alias("n_scored"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("mean"), 2))).alias("rmse_mean"),
        F.sqrt(F.avg(F.pow("error", F.lit(2)))).alias("rmse_model"),
        *[F.count_if(f).alias(f"n_{f}") for f in flags])
