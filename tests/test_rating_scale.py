"""Steps on the whole rating log join small tables to the rows and never shuffle the rows for it."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fennel.functions.hashing import hash_key
from fennel.operators import effects as fx
from fennel.operators.split import exact_stratified_draw, leak_free_sides, quantile_strata
from fennel.sources import ratings as src


@pytest.fixture
def no_small_tables(spark):
    """Spark takes no table for small by itself, as with a large input."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sides_need_no_shuffle_of_rows(spark, no_small_tables):
    rows = spark.createDataFrame(
        [(1, 1, False), (1, 2, True), (2, 1, True), (3, 1, False), (3, 3, True), (None, 1, True)], "u long, m long, drawn boolean")
    rows = rows.unionByName(spark.createDataFrame([(1, 2, False)], "u long, m long, drawn boolean"))
    sided = leak_free_sides(rows, "drawn", ["u", "m"], "checked", "reference", "fallback")
    assert "Exchange hashpartitioning" not in plan(sided)
    assert {(r["u"], r["m"], r["drawn"]): r["side"] for r in sided.collect()} == {
        (1, 1, False): "reference", (3, 1, False): "reference", (1, 2, False): "reference", (1, 2, True): "checked",
        (2, 1, True): "fallback", (3, 3, True): "fallback", (None, 1, True): "fallback"}


def test_cut_points_of_strata_are_computed_once(spark):
    rows = spark.createDataFrame([(x,) for x in (1.0, 1.0, 2.0, 3.0, 4.0, 4.5, 5.0, 5.0, 5.0, None)], "x double")
    found = quantile_strata(rows, "x")
    assert "percentile" not in plan(found)
    # Quartiles 2, 4 and 5; the largest value is 5, too.
    assert {r["x"]: r["stratum"] for r in found.collect()} == {1.0: 1, 2.0: 1, 3.0: 2, 4.0: 2, 4.5: 3, 5.0: 3, None: None}


def test_a_draw_hashes_each_row_once_to_mark_it(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("s"),
                                    F.when(F.col("id") % 5 > 0, F.col("id") * 0.5).alias("x"))
    drawn = exact_stratified_draw(rows, ["s"], 0.1, 7, ["id", "x"], salt="some")
    assert plan(drawn).count("md5(") == 1
    place = F.row_number().over(Window.partitionBy("s").orderBy(hash_key(rows, 7, "some", ["id", "x"]), "id"))
    ranked = rows.withColumn("drawn", place <= 100)
    assert sorted(map(str, drawn.collect())) == sorted(map(str, ranked.collect()))


def test_a_draw_is_exact_among_equal_rows(spark):
    rows = spark.range(40).select(F.lit("a").alias("s"), F.lit(1).alias("x")).unionByName(
        spark.range(3).select(F.lit(None).alias("s"), F.lit(1).alias("x")))
    for p, counts in ((0.0, {"a": 0, None: 0}), (0.5, {"a": 20, None: 2}), (1.0, {"a": 40, None: 3})):
        drawn = exact_stratified_draw(rows, ["s"], p, 1, ["x"])
        assert {r["s"]: r["n"] for r in drawn.groupBy("s").agg(F.count_if("drawn").alias("n")).collect()} == counts
        assert drawn.count() == 43


def test_rejected_log_rows_need_no_shuffle(spark, no_small_tables):
    at = dt.datetime(2001, 1, 1)
    log = spark.createDataFrame([(1, 1, 3.0, 10, at), (1, 1, 3.0, 10, at), (1, 9, 3.0, 10, at), (1, 1, None, 10, at)],
                                src.RATING_LOG_SCHEMA)
    valid, rejected = src.validate_rating_log(log, spark.createDataFrame([(1,)], "movie_id long"))
    assert "Exchange hashpartitioning" not in plan(rejected)
    assert valid.count() == 1
    assert sorted(r["reason"] for r in rejected.collect()) == ["null_rating", "unknown_movie"]


def test_rows_are_shuffled_before_effects_are_added(spark, no_small_tables, monkeypatch):
    rows = spark.range(200).select((F.col("id") % 7).alias("movie_id"), (F.col("id") % 30).alias("user_id"),
                                   (F.col("id") % 3).alias("week"), (F.col("id") % 5 + 1.0).alias("rating"))
    stages, lambdas = (fx.MOVIE, fx.USER, fx.WEEK), [0.0, 1.0, 4.0]
    usual = fx.score(fx.predict(rows, fx.fit_effects(rows, stages, lambdas)), lambdas).collect()
    monkeypatch.setattr(fx, "BROADCAST_VALUES", 50)  # less than the effects of 30 users
    effects = fx.fit_effects(rows, stages, lambdas)
    assert effects.sums["movie"].columns == ["movie_id", "n", "s_0"]
    predicted = fx.predict(rows, effects)
    lines = plan(predicted.select("rating", "pred_2")).splitlines()
    merge = next(i for i, line in enumerate(lines) if "SortMergeJoin" in line)
    assert not any("BroadcastHashJoin" in line for line in lines[merge:])
    for a, b in zip(usual, fx.score(predicted, lambdas).collect()):
        assert a["rmse"] == pytest.approx(b["rmse"], rel=1e-12)
