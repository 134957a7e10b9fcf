"""Rating jobs: catalogue, rating fact, hold-out splits and the additive-effects models.

Every public function takes ``(spark, folder)`` where ``folder`` holds the Parquet tables
``rating_log``, ``movie_lines`` (and ``rating_drop``), and returns a DataFrame. Shared
upstream results - the catalogue, the fact, the splits - are written once per process
under the session's checkpoint folder and read back by every job that needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fennel import store
from fennel.functions.timebuckets import week_of, year_of
from fennel.operators import effects as fx
from fennel.operators.relational import bounded_broadcast, ranked_top
from fennel.operators.split import exact_stratified_draw, leak_free_sides, quantile_strata
from fennel.sources import ratings as src

HOLDOUT_P = 0.1
TRAIN_P = 0.8
SEED = 1
FINAL_PENALTY_GRID = fx.unit_grid(10)


def _path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


# --------------------------------------------------------------------------- sources

def catalogue_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The parsed catalogue and its quarantine of rejected lines (both written)."""
    key = store.source_key(folder)

    def parsed():
        lines = src.read_table(spark, _path(folder, "movie_lines"), src.MOVIE_LINES_SCHEMA)
        return src.parse_movie_lines(lines)

    cat = store.materialise(spark, "catalogue", key, lambda: parsed()[0])
    rej = store.materialise(spark, "catalogue_rejects", key, lambda: parsed()[1])
    return cat, rej


def catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue_tables(spark, folder)[0]


def rating_log(spark: SparkSession, folder: str) -> DataFrame:
    return src.read_table(spark, _path(folder, "rating_log"), src.RATING_LOG_SCHEMA)


def fact(spark: SparkSession, folder: str) -> DataFrame:
    """The rating fact: distinct valid log rows with title and genres (written once)."""
    key = store.source_key(folder)
    cat = catalogue(spark, folder)

    def build():
        valid, _ = src.validate_rating_log(rating_log(spark, folder), cat)
        return src.rating_fact(valid, bounded_broadcast(cat, src.CATALOGUE_BROADCAST_ROWS))

    store.materialise(spark, "rating_quarantine", key,
                      lambda: src.validate_rating_log(rating_log(spark, folder), cat)[1])
    return store.materialise(spark, "rating_fact", key, build)


def parse_movie_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per movie id: title and whole genre string of its first accepted line."""
    return catalogue(spark, folder).select("movie_id", "title", "genres", "line_no")


def load_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The six-field rating fact (plus load time) after validation and de-duplication."""
    return fact(spark, folder).select(*src.FACT_COLUMNS)


def ingest_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rating log rows by first failing validity reason, all reasons listed."""
    return src.reject_counts(rating_log(spark, folder), catalogue(spark, folder))


def catalogue_reject_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue lines left out of the catalogue, with line number, text and reason.

    Reasons: no_separator (no ``::``), bad_id (not an integer id) and repeated_id (a
    later line of an id that an earlier line already defined).
    """
    return catalogue_tables(spark, folder)[1].select("line_no", "line", "reason").orderBy("line_no")


def rating_drop_quarantine_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered rating lines by validation outcome, every reason listed, with shares."""
    from fennel.sources import drops
    raw, valid, quarantine = _drop_tables(spark, folder)
    return drops.outcome_counts(raw, valid, quarantine)


# --------------------------------------------------------------------------- splits

def _with_time_keys(df: DataFrame) -> DataFrame:
    return df.withColumn("week", week_of(F.col("rated_at"))).withColumn(
        "year_start", year_of(F.col("rated_at")))


def _sided(spark, name: str, key: str, draw, **sides) -> DataFrame:
    """The rows of ``draw()`` with their side; the draw is written once, drawn rows apart from the rest."""
    def build():
        written = store.materialise(spark, f"{name}_draw", key, lambda: draw().withColumn(
            "part", F.when(F.col("drawn"), "drawn").otherwise("rest")).drop("drawn"), partition_by=["part"])
        drawn = written.withColumn("drawn", F.col("part") == "drawn").drop("part")
        return leak_free_sides(drawn, "drawn", ["user_id", "movie_id"], **sides).select(
            *src.FACT_COLUMNS, "week", "year_start", "side")
    return store.remember(name, key, build)


def holdout_table(spark: SparkSession, folder: str, p: float = HOLDOUT_P, seed: int = SEED) -> DataFrame:
    """The fact with week, year and a side column ('main' / 'validation')."""
    def draw():
        f = quantile_strata(fact(spark, folder), "rating")
        return _with_time_keys(exact_stratified_draw(f, ["stratum"], p, seed, src.FACT_KEY, salt="holdout").select(
            *src.FACT_COLUMNS, "drawn"))

    return _sided(spark, "holdout", store.source_key(folder, p, seed), draw, checked_side="validation",
                  reference_side="main", fallback_side="main")


def train_test_table(spark: SparkSession, folder: str, p: float = TRAIN_P, seed: int = SEED) -> DataFrame:
    """Main rows with side 'train' / 'test' / 'dropped'."""
    def draw():
        m = quantile_strata(main_rows(spark, folder), "rating")
        return exact_stratified_draw(m, ["stratum"], p, seed, src.FACT_KEY, salt="train_test").drop("stratum")

    # The drawn rows are train; the rest are checked against them.
    return _sided(spark, "train_test", store.source_key(folder, p, seed), draw, checked_side="test",
                  reference_side="train", fallback_side="dropped", check_drawn=False)


def side_rows(table: DataFrame, side: str) -> DataFrame:
    return table.where(F.col("side") == side).drop("side")


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with side 'main' or 'validation'; validation users and movies occur in main."""
    return holdout_table(spark, folder).select(*src.FACT_COLUMNS, "side")


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Main rows with side 'train', 'test' or 'dropped'."""
    return train_test_table(spark, folder).select(*src.FACT_COLUMNS, "side")


def train_rows(spark, folder):
    return side_rows(train_test_table(spark, folder), "train")


def test_rows(spark, folder):
    return side_rows(train_test_table(spark, folder), "test")


def main_rows(spark, folder):
    return side_rows(holdout_table(spark, folder), "main")


def validation_rows(spark, folder):
    return side_rows(holdout_table(spark, folder), "validation")


# --------------------------------------------------------------------------- effect models

STAGE_PREFIXES = {
    "naive": (),
    "movie": (fx.MOVIE,),
    "movie_user": (fx.MOVIE, fx.USER),
    "movie_user_week": (fx.MOVIE, fx.USER, fx.WEEK),
    "movie_user_week_genre": fx.FOUR_STAGES,
}


def _fitted(spark, folder, name: str, stages, lambdas, rows=train_rows) -> fx.Effects:
    key = store.source_key(folder, name, tuple(s.name for s in stages), tuple(lambdas))
    return store.remember("effects", key, lambda: fx.fit_effects(rows(spark, folder), stages, lambdas))


def _rmse_row(spark, folder, stages, lambdas=(0.0,), with_lambda=False) -> DataFrame:
    eff = _fitted(spark, folder, "train", stages, list(lambdas))
    scored = fx.score(fx.predict(test_rows(spark, folder), eff), eff.lambdas)
    cols = ["rmse", "n_test", "n_missing"]
    return scored.select(*(["lambda"] if with_lambda else []), *cols)


def rmse_naive(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE of predicting the mean training rating everywhere."""
    return _rmse_row(spark, folder, STAGE_PREFIXES["naive"])


def rmse_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE of mean + movie effect."""
    return _rmse_row(spark, folder, STAGE_PREFIXES["movie"])


def rmse_movie_user(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE of mean + movie + user effects (user fitted on movie residuals)."""
    return _rmse_row(spark, folder, STAGE_PREFIXES["movie_user"])


def rmse_movie_user_week(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE of mean + movie + user + rating-week effects."""
    return _rmse_row(spark, folder, STAGE_PREFIXES["movie_user_week"])


def rmse_all_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE of the four-stage model (movie, user, week, genre)."""
    return _rmse_row(spark, folder, STAGE_PREFIXES["movie_user_week_genre"])


def regularised_movie_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE of mean + movie effect shrunk with penalty 3."""
    return _rmse_row(spark, folder, (fx.MOVIE,), lambdas=(3.0,), with_lambda=True)


def _sweep(spark, folder, stages, lambdas, name="sweep") -> DataFrame:
    key = store.source_key(folder, name, tuple(s.name for s in stages), tuple(lambdas))

    def build():
        eff = _fitted(spark, folder, "train", stages, list(lambdas))
        return fx.score(fx.predict(test_rows(spark, folder), eff), eff.lambdas)

    return store.materialise(spark, "sweep", key, build).orderBy("lambda")


def lambda_sweep_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE for movie-effect penalties 0, 0.25, ..., 10."""
    return _sweep(spark, folder, (fx.MOVIE,), fx.quarter_grid()).select("lambda", "rmse")


def lambda_sweep_movie_user(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE for one shared movie and user penalty 0, 0.25, ..., 10."""
    return _sweep(spark, folder, (fx.MOVIE, fx.USER), fx.quarter_grid()).select("lambda", "rmse")


def lambda_sweep_all_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE of the four-stage model for penalties 0, 1, ..., 10."""
    return _sweep(spark, folder, fx.FOUR_STAGES, FINAL_PENALTY_GRID).select("lambda", "rmse")


def pick_best_lambda(sweep: DataFrame) -> DataFrame:
    """The penalty with the lowest non-null RMSE (ties to the smaller); nulls if none."""
    best = sweep.where(F.col("rmse").isNotNull()).agg(F.min(F.struct("rmse", "lambda")).alias("b"))
    return best.select(F.col("b.lambda").alias("lambda"), F.col("b.rmse").alias("rmse"))


def best_lambda(spark: SparkSession, folder: str) -> DataFrame:
    """Best penalty of the four-stage sweep."""
    return pick_best_lambda(lambda_sweep_all_effects(spark, folder))


def year_effect_variant(spark: SparkSession, folder: str) -> DataFrame:
    """Four-stage sweep 0..10 with the nearest-New-Year time effect, unclamped."""
    stages = (fx.MOVIE, fx.USER, fx.YEAR, fx.GENRE)
    return _sweep(spark, folder, stages, FINAL_PENALTY_GRID, name="year").select(
        "lambda", "rmse", "min_pred", "max_pred")


def effects_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """League table: test RMSE of the five plain models and the best regularised one."""
    eff = _fitted(spark, folder, "train", fx.FOUR_STAGES, FINAL_PENALTY_GRID)
    plain = fx.score_nested(test_rows(spark, folder), eff, list(STAGE_PREFIXES))
    sweep = _sweep(spark, folder, fx.FOUR_STAGES, FINAL_PENALTY_GRID)
    # The best penalty, or 0 when every penalty scored null (as for the final model).
    best = pick_best_lambda(sweep.select("lambda", "rmse")).select(
        F.coalesce(F.col("lambda"), F.lit(0.0)).alias("lambda"))
    reg = (sweep.join(F.broadcast(best), "lambda")
           .select(F.lit("regularised").alias("method"), "rmse", "n_missing", "n_test"))
    return plain.unionByName(reg)


def _final_lambda(spark, folder) -> float | None:
    def build():
        row = best_lambda(spark, folder).first()
        return None if row is None else row["lambda"]
    return store.remember("final_lambda", store.source_key(folder), build)


def final_effects(spark, folder) -> fx.Effects:
    """Four-stage effects refitted on all main rows at the best penalty.

    When every penalty of the sweep scored null (a test week or genre unseen in train),
    there is no best penalty and the plain means (penalty 0) are used.
    """
    lam = _final_lambda(spark, folder)
    lam = 0.0 if lam is None else lam
    return _fitted(spark, folder, "main", fx.FOUR_STAGES, [lam], rows=main_rows)


def final_effect_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The final model's mean and four effect tables as one long table."""
    key = store.source_key(folder, "final_effects")
    return store.materialise(spark, "final_effects", key,
                             lambda: fx.effect_table_long(final_effects(spark, folder))).select(
        "stage", "movie_id", "user_id", "week", "genres", "effect", "n", "lambda")


def _validation_predicted(spark, folder, clamp):
    eff = final_effects(spark, folder)
    return fx.predict(validation_rows(spark, folder), eff, clamp=clamp)


def validation_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every validation rating with its clamped final-model prediction and residual."""
    key = store.source_key(folder, "validation_predictions")

    def build():
        pred = _validation_predicted(spark, folder, clamp=(0.0, 5.0))
        return pred.select("user_id", "movie_id", "rated_at", "loaded_at", "rating",
                           F.col("pred_0").alias("pred"),
                           (F.col("rating") - F.col("pred_0")).alias("residual"))

    return store.materialise(spark, "validation_predictions", key, build)


def final_model_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Validation RMSE of the final model with predictions clamped to 0..5."""
    lam = final_effects(spark, folder).lambdas[0]
    preds = validation_predictions(spark, folder).withColumnRenamed("pred", "pred_0")
    scored = fx.score(preds, [lam])
    return scored.select("lambda", "rmse", F.col("n_test").alias("n_validation"), "n_missing",
                         "min_pred", "max_pred")


def prediction_range(spark: SparkSession, folder: str) -> DataFrame:
    """Range of unclamped final predictions on validation and counts outside 0..5."""
    p = F.col("pred_0")
    return _validation_predicted(spark, folder, clamp=None).agg(
        F.min(p).alias("min_pred"), F.max(p).alias("max_pred"),
        F.count_if(p < 0).cast("bigint").alias("n_below"),
        F.count_if(p > 5).cast("bigint").alias("n_above"),
        F.count_if(p.isNull()).cast("bigint").alias("n_null"))


def _movie_sums(spark, folder) -> DataFrame:
    """Per train movie: n and sum of (rating - mu)."""
    train = train_rows(spark, folder)
    mu = train.agg(F.avg("rating").alias("mu"))
    return (train.crossJoin(F.broadcast(mu)).groupBy("movie_id")
            .agg(F.count("*").alias("n"), F.sum(F.col("rating") - F.col("mu")).alias("s")))


def raw_vs_regularised_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Each train movie's raw mean effect next to its penalty-3 effect and support."""
    s = _movie_sums(spark, folder)
    return s.select("movie_id", (F.col("s") / F.col("n")).alias("original"),
                    (F.col("s") / (F.col("n") + 3.0)).alias("regularised"),
                    F.col("n").cast("bigint").alias("n"), F.sqrt("n").alias("sqrt_n"))


def _ranked_effects(spark, folder, penalty: float, largest: bool) -> DataFrame:
    s = _movie_sums(spark, folder).select(
        "movie_id", (F.col("s") / (F.col("n") + F.lit(penalty))).alias("b_m"), "n")
    order = [F.col("b_m").desc() if largest else F.col("b_m").asc(), F.col("movie_id").asc()]
    top = ranked_top(s, 10, order)
    titles = catalogue(spark, folder).select("movie_id", "title")
    return (top.join(F.broadcast(titles), "movie_id", "left")
            .select("rank", "movie_id", "title", "b_m", F.col("n").cast("bigint").alias("n"))
            .orderBy("rank"))


def best_movie_effects(spark, folder):
    """Ten movies with the largest raw effect."""
    return _ranked_effects(spark, folder, 0.0, True)


def worst_movie_effects(spark, folder):
    """Ten movies with the smallest raw effect."""
    return _ranked_effects(spark, folder, 0.0, False)


def best_regularised_effects(spark, folder):
    """Ten movies with the largest penalty-3 effect."""
    return _ranked_effects(spark, folder, 3.0, True)


def worst_regularised_effects(spark, folder):
    """Ten movies with the smallest penalty-3 effect."""
    return _ranked_effects(spark, folder, 3.0, False)


def top_absolute_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """The ten test ratings the movie-effect model misses most, with titles."""
    eff = _fitted(spark, folder, "train", (fx.MOVIE,), [0.0])
    pred = fx.predict(test_rows(spark, folder), eff).withColumn(
        "residual", F.col("rating") - F.col("pred_0"))
    order = [F.abs("residual").desc(), F.col("movie_id").asc(), F.col("user_id").asc(),
             F.col("rated_at").asc(), F.col("loaded_at").asc()]
    top = ranked_top(pred.select("user_id", "movie_id", "title", "rating", "residual",
                                 "rated_at", "loaded_at"), 10, order)
    return top.select("rank", "user_id", "movie_id", "title", "rating", "residual").orderBy("rank")


# --------------------------------------------------------------------------- deliveries

def _drop_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delivered lines, their valid part and their quarantine (the last two written)."""
    from fennel.sources import drops
    key = store.source_key(folder, "drops")
    cat = catalogue(spark, folder)
    raw = src.read_table(spark, _path(folder, "rating_drop"), src.RATING_DROP_SCHEMA)

    def validated():
        return drops.validate_lines(raw, cat)

    quarantine = store.materialise(spark, "drop_quarantine", key, lambda: validated()[1])
    valid = store.materialise(spark, "drop_valid", key, lambda: validated()[0])
    return raw, valid, quarantine


def merge_rating_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Current rating per (user, movie) after upserting every valid delivered line."""
    from fennel.sources import drops
    key = store.source_key(folder, "drops")
    _, valid, _ = _drop_tables(spark, folder)
    state = store.state_path(spark, "current_ratings", key)
    current = store.remember("current_ratings", key, lambda: drops.upsert_batches(
        spark, state, fact(spark, folder), valid))
    return current.select(*drops.CURRENT_COLUMNS)
