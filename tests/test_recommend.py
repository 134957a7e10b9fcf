"""Recommendations and genre effects against plain loops over the same effects."""

import pytest

from fennel.plans import ratings as R
from fennel.plans import recommend


@pytest.fixture(scope="module")
def rows(spark, folder):
    return recommend._rows(spark, folder).toPandas()


@pytest.fixture(scope="module")
def effects(rows):
    """The staged model fitted with pandas: mean, then one shrunken mean per key and stage."""
    mean, left, tables = rows["rating"].mean(), rows["rating"] - rows["rating"].mean(), {}
    residual = None
    for key in ("movie_id", "user_id", "week", "genres"):
        residual = left
        sums = left.groupby(rows[key]).agg(["sum", "count"])
        tables[key] = sums["sum"] / (sums["count"] + 5)
        left = left - rows[key].map(tables[key])
    return mean, tables, residual


def test_recommendations(spark, folder, rows, effects):
    mean, tables, _ = effects
    movies = R.catalogue(spark, folder).toPandas().set_index("movie_id").loc[tables["movie_id"].index]
    liked = tables["movie_id"] + movies["genres"].map(tables["genres"])
    order = sorted(liked.index, key=lambda m: (-round(liked[m], 6), m))
    got = recommend.recommend_unseen_movies(spark, folder).toPandas().sort_values(["user_id", "rank"])
    seen = rows.groupby("user_id")["movie_id"].agg(set)
    assert set(got["user_id"]) == {u for u, s in seen.items() if len(s) < len(order)}
    for user, mine in got.groupby("user_id"):
        wanted = [m for m in order if m not in seen[user]][:10]
        assert mine["movie_id"].tolist() == wanted and mine["rank"].tolist() == list(range(1, len(wanted) + 1))
        pred = [min(5, max(0, mean + tables["user_id"][user] + liked[m])) for m in wanted]
        assert mine["pred"].tolist() == pytest.approx(pred)


def test_genre_effects(spark, folder, rows, effects):
    _, tables, residual = effects
    split = rows.assign(residual=residual, whole=rows["genres"].map(tables["genres"]),
                        genre=[sorted({g for g in s.split("|") if g}) or [""] for s in rows["genres"]]).explode("genre")
    want = split.groupby("genre").agg(n=("residual", "size"), s=("residual", "sum"), whole=("whole", "mean"))
    got = recommend.movie_genre_effects(spark, folder).toPandas().set_index("genre")
    assert got["n"].to_dict() == want["n"].to_dict()
    assert got["effect"].to_dict() == pytest.approx((want["s"] / (want["n"] + 5)).to_dict())
    assert got["whole_effect"].to_dict() == pytest.approx(want["whole"].to_dict())
