"""Wine profiling and split jobs against DuckDB SQL over the same tables."""

import pytest

from fennel.plans import wine as W
from fennel.plans import wine_sql as Q
from tests.oracle import assert_same_rows, duck

CASES = [
    ("load_wine_samples", Q.LOAD_WINE_SAMPLES_SQL),
    ("wine_numeric_summary", Q.WINE_NUMERIC_SUMMARY_SQL),
    ("wine_level_counts", Q.WINE_LEVEL_COUNTS_SQL),
    ("wine_correlation_matrix", Q.WINE_CORRELATION_MATRIX_SQL),
    ("wine_feature_histograms", Q.WINE_FEATURE_HISTOGRAMS_SQL),
    ("wine_density_by_level", Q.WINE_DENSITY_BY_LEVEL_SQL),
    ("wine_stratified_split", Q.WINE_STRATIFIED_SPLIT_SQL),
    ("wine_class_weights", Q.WINE_CLASS_WEIGHTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    got = getattr(W, name)(spark, folder).collect()
    want = duck(folder).execute(sql).fetchall()
    assert_same_rows(got, want, rel=1e-7)


def test_split_quota_per_level(spark, folder):
    import math
    s = W.wine_stratified_split(spark, folder).toPandas()
    for lvl, g in s.groupby("quality_lvl"):
        assert (g.side == "train").sum() == math.ceil(0.8 * len(g) - 1e-9)
