"""Descriptive rating jobs against DuckDB SQL, plus property checks for sketches and samples."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fennel.plans import explore as E
from fennel.plans import explore_sql as Q
from fennel.plans import ratings as R
from tests.oracle import assert_same_rows, duck

CASES = [
    ("rating_shape_counts", Q.RATING_SHAPE_COUNTS_SQL, False),
    ("rating_value_counts", Q.RATING_VALUE_COUNTS_SQL, True),
    ("most_rated_movies", Q.MOST_RATED_MOVIES_SQL, False),
    ("weekly_mean_rating", Q.WEEKLY_MEAN_RATING_SQL, True),
    ("user_activity_by_year", Q.USER_ACTIVITY_BY_YEAR_SQL, True),
    ("genre_mean_sd_bounds", Q.GENRE_MEAN_SD_BOUNDS_SQL, False),
    ("ratings_per_movie_histogram", Q.RATINGS_PER_MOVIE_HISTOGRAM_SQL, True),
    ("ratings_per_user_histogram", Q.RATINGS_PER_USER_HISTOGRAM_SQL, True),
    ("log_count_histograms", Q.LOG_COUNT_HISTOGRAMS_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql, ordered):
    got = getattr(E, name)(spark, folder).collect()
    want = duck(folder).execute(sql).fetchall()
    assert_same_rows(got, want, ordered=ordered)


def test_weekly_trend_matches_direct_fit(spark, folder):
    weeks = E.weekly_mean_rating(spark, folder).toPandas()
    x = np.array([(w - weeks.week.min()).days for w in weeks.week], dtype=float)
    x = x + (weeks.week.min() - __import__("datetime").date(1970, 1, 1)).days
    y = weeks.mean_rating.to_numpy()
    got = E.weekly_trend_smooth(spark, folder).toPandas()
    m = len(x)
    q = max(3, int(np.floor(0.75 * m)))
    for row in got.itertuples():
        d = np.abs(x - row.x0_day)
        idx = np.argsort(d, kind="stable")[:q]
        dm = d[idx].max()
        w = (1 - (d[idx] / dm) ** 3) ** 3 if dm > 0 else np.ones(q)
        X = np.vstack([np.ones(q), x[idx] - row.x0_day, (x[idx] - row.x0_day) ** 2]).T
        b = np.linalg.lstsq(X.T @ (w[:, None] * X), X.T @ (w * y[idx]), rcond=None)[0]
        assert abs(b[0] - row.trend) < 1e-6


def test_dev_sample_exact_size_and_repeatable(spark, folder):
    n_rows = R.fact(spark, folder).count()
    a = E.dev_sample_ratings(spark, folder, n=100, seed=3)
    b = E.dev_sample_ratings(spark, folder, n=100, seed=3)
    c = E.dev_sample_ratings(spark, folder, n=100, seed=4)
    assert a.count() == min(100, n_rows)
    assert a.distinct().count() == a.count()
    assert sorted(a.collect()) == sorted(b.collect())
    assert sorted(a.collect()) != sorted(c.collect())
    assert a.join(R.fact(spark, folder).select(*a.columns), a.columns, "left_anti").count() == 0


def test_approx_distinct_raters_within_five_percent(spark, folder):
    f = R.fact(spark, folder)
    exact = {r.movie_id: r.c for r in f.groupBy("movie_id").agg(F.count_distinct("user_id").alias("c")).collect()}
    exact[None] = f.select("user_id").distinct().count()
    got = {r.movie_id: r.raters for r in E.approx_distinct_raters(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v + 1e-9


def test_approx_quantiles_rank_error(spark, folder):
    f = R.fact(spark, folder)
    got = E.approx_activity_quantiles(spark, folder).collect()
    counts = {"user": sorted(r.n for r in f.groupBy("user_id").agg(F.count("*").alias("n")).collect()),
              "movie": sorted(r.n for r in f.groupBy("movie_id").agg(F.count("*").alias("n")).collect())}
    for r in got:
        vals = counts[r.entity]
        k = len(vals)
        lo = np.searchsorted(vals, r.value, side="left")
        hi = np.searchsorted(vals, r.value, side="right")
        assert r.value in vals
        assert lo - 0.01 * k - 1 <= r.q * k <= hi + 0.01 * k + 1


def test_approx_split_laws(spark, folder):
    s = E.approx_stratified_split(spark, folder)
    assert s.count() == R.fact(spark, folder).count()
    main = s.where("side = 'main'")
    val = s.where("side = 'validation'")
    assert val.join(main.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert val.join(main.select("movie_id").distinct(), "movie_id", "left_anti").count() == 0
