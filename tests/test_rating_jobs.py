"""Rating jobs against independent DuckDB SQL over the same tables."""

import pytest

from fennel.plans import ratings as R
from fennel.plans import ratings_sql as Q
from tests.oracle import assert_same_rows, duck

CASES = [
    ("parse_movie_lines", Q.PARSE_MOVIE_LINES_SQL, False),
    ("load_ratings", Q.LOAD_RATINGS_SQL, False),
    ("ingest_reject_counts", Q.INGEST_REJECT_COUNTS_SQL, True),
    ("catalogue_reject_lines", Q.CATALOGUE_REJECT_LINES_SQL, True),
    ("rating_drop_quarantine_counts", Q.RATING_DROP_QUARANTINE_COUNTS_SQL, True),
    ("holdout_split", Q.HOLDOUT_SPLIT_SQL, False),
    ("train_test_split", Q.TRAIN_TEST_SPLIT_SQL, False),
    ("rmse_naive", Q.RMSE_NAIVE_SQL, False),
    ("rmse_movie", Q.RMSE_MOVIE_SQL, False),
    ("rmse_movie_user", Q.RMSE_MOVIE_USER_SQL, False),
    ("rmse_movie_user_week", Q.RMSE_MOVIE_USER_WEEK_SQL, False),
    ("rmse_all_effects", Q.RMSE_ALL_EFFECTS_SQL, False),
    ("regularised_movie_rmse", Q.REGULARISED_MOVIE_RMSE_SQL, False),
    ("lambda_sweep_movie", Q.LAMBDA_SWEEP_MOVIE_SQL, False),
    ("lambda_sweep_movie_user", Q.LAMBDA_SWEEP_MOVIE_USER_SQL, False),
    ("lambda_sweep_all_effects", Q.LAMBDA_SWEEP_ALL_EFFECTS_SQL, False),
    ("best_lambda", Q.BEST_LAMBDA_SQL, False),
    ("year_effect_variant", Q.YEAR_EFFECT_VARIANT_SQL, False),
    ("effects_model_report", Q.EFFECTS_MODEL_REPORT_SQL, False),
    ("final_model_rmse", Q.FINAL_MODEL_RMSE_SQL, False),
    ("validation_predictions", Q.VALIDATION_PREDICTIONS_SQL, False),
    ("prediction_range", Q.PREDICTION_RANGE_SQL, False),
    ("final_effect_tables", Q.FINAL_EFFECT_TABLES_SQL, False),
    ("raw_vs_regularised_effects", Q.RAW_VS_REGULARISED_EFFECTS_SQL, False),
    ("best_movie_effects", Q.BEST_MOVIE_EFFECTS_SQL, True),
    ("worst_movie_effects", Q.WORST_MOVIE_EFFECTS_SQL, True),
    ("best_regularised_effects", Q.BEST_REGULARISED_EFFECTS_SQL, True),
    ("worst_regularised_effects", Q.WORST_REGULARISED_EFFECTS_SQL, True),
    ("top_absolute_residuals", Q.TOP_ABSOLUTE_RESIDUALS_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql, ordered):
    got = getattr(R, name)(spark, folder).collect()
    want = duck(folder).execute(sql).fetchall()
    assert_same_rows(got, want, ordered=ordered)


def test_merge_rating_drop_matches_reference_sql(spark, folder):
    got = R.merge_rating_drop(spark, folder).collect()
    want = duck(folder).execute(Q.MERGE_RATING_DROP_SQL).fetchall()
    assert_same_rows(got, want)


def test_upsert_restarts_without_reapplying(spark, folder, tmp_path):
    from fennel.sources import drops
    cat = R.catalogue(spark, folder)
    raw = R.src.read_table(spark, R._path(folder, "rating_drop"), R.src.RATING_DROP_SCHEMA)
    valid, _ = drops.validate_lines(raw, cat)
    state = str(tmp_path / "current")
    # First run sees batches 1..6 only (a stop half-way through the deliveries).
    part = drops.upsert_batches(spark, state, R.fact(spark, folder), valid.where("batch_no <= 6"))
    assert part.count() > 0
    full = drops.upsert_batches(spark, state, R.fact(spark, folder), valid)
    again = drops.upsert_batches(spark, state, R.fact(spark, folder), valid)
    one_pass = drops.merge_current(drops.initial_current(R.fact(spark, folder)), valid)
    cols = drops.CURRENT_COLUMNS
    assert sorted(full.select(*cols).collect()) == sorted(one_pass.select(*cols).collect())
    assert sorted(again.select(*cols).collect()) == sorted(full.select(*cols).collect())
