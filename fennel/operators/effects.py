"""Staged additive-effects rating model with a penalty sweep computed in one plan.

The model predicts ``mu + b_1[key_1] + ... + b_k[key_k]``. Stages are fitted in order,
each on the residual left by the earlier stages:

    b_s[key] = sum(residual over the key's rows) / (n_key + lambda)

``lambda = 0`` gives plain group means. A sweep over many penalties needs no loop: every
residual and effect is carried as one column per penalty value, so each stage is one
grouped aggregate over the training rows, whatever the grid size.

What is kept of a stage are the sums and counts of its keys. No penalty acts before the first
stage, so that one has a single sum. Tables of few values (movie, week, genre) are joined back
with a broadcast, others by a shuffle join, which comes first, while the rows are still
narrow. Each table is written to the checkpoint folder, so later stages read a short plan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tables of up to so many values (of 8 bytes) are broadcast.
BROADCAST_VALUES = 5_000_000


@dataclass(frozen=True)
class Stage:
    """One additive effect: its name and the column it is keyed by."""
    name: str
    key: str


MOVIE = Stage("movie", "movie_id")
USER = Stage("user", "user_id")
WEEK = Stage("week", "week")
YEAR = Stage("year", "year_start")
GENRE = Stage("genre", "genres")
FOUR_STAGES = (MOVIE, USER, WEEK, GENRE)


def quarter_grid(upper: float = 10.0, step_divisor: int = 4) -> list[float]:
    """Penalties 0, 1/d, 2/d, ..., upper built from integers, so each value is exact."""
    return [i / step_divisor for i in range(int(round(upper * step_divisor)) + 1)]


def unit_grid(upper: int = 10) -> list[float]:
    return [float(i) for i in range(upper + 1)]


@dataclass
class Effects:
    """A fitted model: the mean, the sums behind each stage's effects, and the penalty grid."""
    lambdas: list[float]
    mu: DataFrame                                   # one row: mu, n
    stages: list[Stage]
    sums: dict[str, DataFrame] = field(default_factory=dict)  # key, n, s_0 (.. s_{L-1} after the first stage)

    def table(self, name: str) -> DataFrame:
        """``key, n, b_0 .. b_{L-1}`` of a stage: one effect per penalty."""
        sums = self.sums[name]
        return sums.select(sums.columns[0], "n", *[
            (F.col(sums.columns[min(2 + j, len(sums.columns) - 1)]) / (F.col("n") + F.lit(lam))).alias(f"b_{j}")
            for j, lam in enumerate(self.lambdas)])


def _persist(df: DataFrame) -> DataFrame:
    from fennel.store import ensure_checkpoint_dir
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _with_effects(rows: DataFrame, effects: Effects, how: str, penalties: int) -> tuple[DataFrame, list[list[Column]]]:
    """``rows`` joined with the mean and all fitted stages, and each stage's effect for the first ``penalties``."""
    tables, found = [], []
    for i, stage in enumerate(s for s in effects.stages if s.name in effects.sums):
        sums = effects.sums[stage.name]
        names = sums.columns[2:2 + penalties]
        table = sums.select(stage.key, F.col("n").alias(f"_n{i}"), *[F.col(c).alias(f"_{c}_{i}") for c in names])
        tables.append((sums.count() * len(table.columns) <= BROADCAST_VALUES, stage.key, table))
        found.append([F.col(f"_{names[min(j, len(names) - 1)]}_{i}") / (F.col(f"_n{i}") + F.lit(lam))
                      for j, lam in enumerate(effects.lambdas[:penalties])])
    for small, key, table in sorted(tables, key=lambda t: t[0]):
        rows = rows.join(F.broadcast(table) if small else table, key, how)
    return rows.crossJoin(F.broadcast(effects.mu.select("mu"))), found


def fit_effects(train: DataFrame, stages: list[Stage] | tuple[Stage, ...], lambdas: list[float],
                rating: str = "rating") -> Effects:
    """Fit the staged effects on ``train`` for every penalty in ``lambdas`` at once."""
    lambdas = [float(v) for v in lambdas]
    base = train.select(*dict.fromkeys(s.key for s in stages), rating)
    mu = _persist(base.agg(F.avg(rating).alias("mu"), F.count("*").alias("n")))
    effects = Effects(lambdas=lambdas, mu=mu, stages=list(stages))
    for stage in stages:
        work, earlier = _with_effects(base, effects, "inner", len(lambdas))
        left = [F.col(rating) - F.col("mu")] * (len(lambdas) if earlier else 1)
        for found in earlier:
            left = [r - b for r, b in zip(left, found)]
        effects.sums[stage.name] = _persist(work.groupBy(stage.key).agg(
            F.count("*").alias("n"), *[F.sum(r).alias(f"s_{j}") for j, r in enumerate(left)]))
    return effects


def predict(rows: DataFrame, effects: Effects, clamp: tuple[float, float] | None = None, prefix: str = "pred") -> DataFrame:
    """Add one prediction column per penalty (``pred_0`` ...) to ``rows``.

    A row whose key is missing from any stage's table gets a null prediction. With
    ``clamp=(lo, hi)`` predictions are limited to the range; null stays null.
    """
    out, stages = _with_effects(rows, effects, "left", len(effects.lambdas))
    preds = []
    for j in range(len(effects.lambdas)):
        s = F.col("mu")
        for found in stages:
            s = s + found[j]
        if clamp is not None:
            lo, hi = clamp
            s = F.when(s.isNull(), F.lit(None).cast("double")).otherwise(
                F.when(s < lo, F.lit(float(lo))).when(s > hi, F.lit(float(hi))).otherwise(s))
        preds.append(s.alias(f"{prefix}_{j}"))
    return out.select(*rows.columns, *preds)


def score(predicted: DataFrame, lambdas: list[float], rating: str = "rating",
          prefix: str = "pred") -> DataFrame:
    """RMSE per penalty over all rows: null when any prediction is null.

    Returns one row per penalty: lambda, rmse, n_test, n_missing, min_pred, max_pred.
    All penalties come from one aggregate over the rows.
    """
    n_l = len(lambdas)
    aggs = [F.count("*").alias("n_test"),
            F.count_if(F.col(f"{prefix}_0").isNull()).alias("n_missing")]
    for j in range(n_l):
        p = F.col(f"{prefix}_{j}")
        aggs += [F.sum((F.col(rating) - p) * (F.col(rating) - p)).alias(f"sse_{j}"),
                 F.min(p).alias(f"lo_{j}"), F.max(p).alias(f"hi_{j}")]
    row = predicted.agg(*aggs)
    strict = [F.when(F.col("n_missing") > 0, F.lit(None).cast("double"))
              .otherwise(F.sqrt(F.try_divide(F.col(f"sse_{j}"), F.col("n_test"))))
              for j in range(n_l)]
    per_lambda = F.array(*[
        F.struct(F.lit(float(lam)).alias("lambda"), strict[j].alias("rmse"),
                 F.col(f"lo_{j}").alias("min_pred"), F.col(f"hi_{j}").alias("max_pred"))
        for j, lam in enumerate(lambdas)])
    return row.select("n_test", "n_missing", F.inline(per_lambda)).select(
        "lambda", "rmse", F.col("n_test").cast("bigint").alias("n_test"),
        F.col("n_missing").cast("bigint").alias("n_missing"), "min_pred", "max_pred")


def score_nested(rows: DataFrame, effects: Effects, names: list[str], rating: str = "rating") -> DataFrame:
    """RMSE of the mean alone, then with one more stage each, from a single pass over ``rows``.

    ``names`` labels the models, from no stage to all of them. The first penalty's effects
    are used. As in ``score``, a model that misses any row has a null RMSE. Returns
    ``method, rmse, n_missing, n_test``.
    """
    joined, stages = _with_effects(rows, effects, "left", 1)
    preds = [F.col("mu")]
    for found in stages:
        preds.append(preds[-1] + found[0])
    sums = joined.agg(F.count("*").alias("n_test"), *[
        agg for i, p in enumerate(preds) for agg in (
            F.sum((F.col(rating) - p) * (F.col(rating) - p)).alias(f"sse_{i}"), F.count_if(p.isNull()).alias(f"missing_{i}"))])
    return sums.select("n_test", F.inline(F.array(*[
        F.struct(F.lit(name).alias("method"), F.when(F.col(f"missing_{i}") == 0, F.sqrt(
            F.try_divide(F.col(f"sse_{i}"), F.col("n_test")))).alias("rmse"), F.col(f"missing_{i}").alias("n_missing"))
        for i, name in enumerate(names)]))).select("method", "rmse", "n_missing", "n_test")


def sweep(train: DataFrame, test: DataFrame, stages, lambdas: list[float], rating: str = "rating",
          clamp: tuple[float, float] | None = None) -> DataFrame:
    """Fit on ``train`` for every penalty and score each on ``test``."""
    effects = fit_effects(train, stages, lambdas, rating)
    return score(predict(test, effects, clamp), effects.lambdas, rating)


def effect_table_long(effects: Effects, j: int = 0) -> DataFrame:
    """The mean and every stage's effects at penalty index ``j`` as one long table.

    Columns: stage, one column per stage key (null outside its stage), effect, n, lambda.
    """
    keys = [s.key for s in effects.stages]
    lam = F.lit(float(effects.lambdas[j]))
    parts = [effects.mu.select(F.lit("mean").alias("stage"), *[F.lit(None).alias(k) for k in keys],
                               F.col("mu").alias("effect"), F.col("n").cast("bigint").alias("n"))]
    for s in effects.stages:
        t = effects.table(s.name)
        parts.append(t.select(F.lit(s.name).alias("stage"),
                              *[(F.col(k) if k == s.key else F.lit(None)).alias(k) for k in keys],
                              F.col(f"b_{j}").alias("effect"), F.col("n").cast("bigint").alias("n")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=False)
    return out.withColumn("lambda", lam)
