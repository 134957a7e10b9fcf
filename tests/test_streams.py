"""Streaming ingest: same result as the batch load across micro-batches and a restart."""

import os

import pyarrow.parquet as pq
import pytest

from fennel.plans import explore as E
from fennel.plans import ratings as R
from fennel.sources.ratings import FACT_COLUMNS
from fennel.streaming import ingest


@pytest.fixture(scope="module")
def odd_folder():
    # The odd copy has nulls, bad ratings and re-delivered rows.
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_ingest_survives_restart_and_matches_batch_load(spark, odd_folder, tmp_path):
    table = pq.read_table(os.path.join(odd_folder, "rating_log.parquet")).sort_by("loaded_at")
    landing = tmp_path / "landing"
    landing.mkdir()
    n = table.num_rows
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    chunks = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(4)]
    paths = ingest.paths_under(str(tmp_path / "pipeline"))
    cat = R.catalogue(spark, odd_folder)

    # First run: only half of the files have landed.
    for i in range(2):
        pq.write_table(chunks[i], landing / f"part-{i}.parquet")
    for q in ingest.ingest_stream(spark, str(landing), cat, paths, max_files_per_trigger=1):
        q.awaitTermination()
    # Restart with the same checkpoints after the rest has landed.
    for i in range(2, 4):
        pq.write_table(chunks[i], landing / f"part-{i}.parquet")
    for q in ingest.ingest_stream(spark, str(landing), cat, paths, max_files_per_trigger=1):
        q.awaitTermination()

    got = spark.read.parquet(paths.fact).select(*FACT_COLUMNS)
    want = R.load_ratings(spark, odd_folder)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    schema = spark.read.parquet(paths.fact).schema
    ingest.weekly_stream(spark, paths, schema).awaitTermination()
    weekly = ingest.read_weekly(spark, paths).select("week", "n", "mean_rating")
    batch = E.weekly_mean_rating(spark, odd_folder).select("week", "n", "mean_rating")
    g = {r.week: (r.n, r.mean_rating) for r in weekly.collect()}
    b = {r.week: (r.n, r.mean_rating) for r in batch.collect()}
    assert g.keys() == b.keys()
    for k in b:
        assert g[k][0] == b[k][0] and abs(g[k][1] - b[k][1]) < 1e-9


def test_seen_rows_are_kept_on_disk(spark, odd_folder, tmp_path):
    """The keys of all rows seen so far must not have to fit in memory; the session keeps its own settings."""
    before = {name: spark.conf.get(name, None) for name in ingest.STATE_ON_DISK}
    landing = tmp_path / "landing"
    landing.mkdir()
    pq.write_table(pq.read_table(os.path.join(odd_folder, "rating_log.parquet")).slice(0, 50), landing / "part-0.parquet")
    fact, rejects = ingest.ingest_stream(spark, str(landing), R.catalogue(spark, odd_folder), ingest.paths_under(str(tmp_path / "p")))
    fact.awaitTermination()
    rejects.awaitTermination()
    (state,) = fact.recentProgress[0].stateOperators
    assert any(name.startswith("rocksdb") for name in state.customMetrics)
    assert {name: spark.conf.get(name, None) for name in ingest.STATE_ON_DISK} == before
