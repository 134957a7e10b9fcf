"""Small inputs, unordered arrivals and half-written state, on rows made up for the tests."""

import datetime as dt
import os

import pytest

from fennel import store
from fennel.plans import explore, wine
from fennel.sources import drops
from fennel.streaming import ingest


def test_stream_keeps_rows_of_files_in_any_order(spark, tmp_path):
    catalogue = spark.createDataFrame([(1, "A", "x")], "movie_id bigint, title string, genres string")
    landing, paths = str(tmp_path / "landing"), ingest.paths_under(str(tmp_path / "out"))
    for i, day in enumerate((300, 200, 1)):  # later files hold older load times
        rows = [(u, 1, 4.0, 900_000_000, dt.datetime(2005, 1, 1) + dt.timedelta(days=day)) for u in range(5)]
        spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, rated_at bigint, "
                                    "loaded_at timestamp").coalesce(1).write.mode("append").parquet(landing)
        for q in ingest.ingest_stream(spark, landing, catalogue, paths):
            q.awaitTermination()
        assert spark.read.parquet(paths.fact).count() == 5 * (i + 1)


def test_upsert_passes_over_half_written_versions_and_takes_new_log_rows(spark, tmp_path):
    state = str(tmp_path / "state")
    schema = "user_id bigint, movie_id bigint, rating double, rated_at timestamp"
    fact = spark.createDataFrame([(1, 1, 3.0, dt.datetime(2001, 1, 1))], schema)
    lines = spark.createDataFrame([(1, 1, 5.0, dt.datetime(2002, 1, 1), 1, 7)], schema + ", batch_no int, drop_id bigint")
    assert [r.rating for r in drops.upsert_batches(spark, state, fact, lines).collect()] == [5.0]
    os.makedirs(store.new_version(state, 9))  # a write that was stopped
    more = fact.union(spark.createDataFrame([(2, 1, 2.0, dt.datetime(2003, 1, 1))], schema))
    got = {r.user_id: r.rating for r in drops.upsert_batches(spark, state, more, lines).collect()}
    assert got == {1: 5.0, 2: 2.0}


def test_failed_write_does_not_block_the_next(spark):
    def broken():
        return spark.range(3).selectExpr("raise_error('made up')")
    with pytest.raises(Exception):
        store.materialise(spark, "once_broken", "k", broken)
    assert store.materialise(spark, "once_broken", "k", lambda: spark.range(3).toDF("id")).count() == 3


def test_small_rater_counts_are_close(spark, monkeypatch):
    rows = spark.range(3000).selectExpr("id movie_id", "explode(sequence(0, 1 + int(id % 19))) u").selectExpr(
        "movie_id", "movie_id * 31 + u * 7919 user_id")
    monkeypatch.setattr(explore, "fact", lambda *_: rows)
    got = {r.movie_id: r.raters for r in explore.approx_distinct_raters(spark, "").collect()}
    assert all(abs(got[m] - (2 + m % 19)) <= 0.05 * (2 + m % 19) for m in range(3000))


def test_complete_wines_are_split_after_leaving_out_nulls(spark, folder):
    import math
    rows = wine.split_table(spark, folder, complete=True).groupBy("quality_lvl").pivot("side", ["train", "test"]).count()
    for r in rows.na.fill(0).collect():
        assert r.train == math.ceil(0.8 * (r.train + r.test))


def test_written_tables_are_compressed_with_zstd(spark):
    """Intermediate tables are the largest part of what the rating jobs write."""
    table = store.materialise(spark, "compressed", store.new_id(), lambda: spark.range(10).coalesce(1))
    assert table.count() == 10 and all(name.endswith(".zstd.parquet") for name in table.inputFiles())
