"""Yearly backtest and taste factors on small made-up ratings."""

import math
import random
from collections import defaultdict

import pytest

from fennel.operators import effects as fx
from fennel.operators.backtest import yearly_errors


def expected_years(rows, penalty=5.0):
    """Fit each year's model by itself, one stage after the other."""
    out = {}
    for year in sorted({r["year"] for r in rows})[1:]:
        train, test = [r for r in rows if r["year"] < year], [r for r in rows if r["year"] == year]
        mean = sum(r["rating"] for r in train) / len(train)
        left, effects = [r["rating"] - mean for r in train], []
        for stage in fx.FOUR_STAGES:
            groups = defaultdict(list)
            for r, x in zip(train, left):
                groups[r[stage.key]].append(x)
            b = {k: sum(v) / (len(v) + penalty) for k, v in groups.items()}
            left = [x - b[r[stage.key]] for r, x in zip(train, left)]
            effects.append((stage.key, b))
        guesses = [min(5, max(0, mean + sum(b.get(r[k], 0) for k, b in effects))) for r in test]
        out[year] = (len(train), len(test), *(sum(r[k] not in b for r in test) for k, b in effects[:2][::-1]),
                     math.sqrt(sum((r["rating"] - mean) ** 2 for r in test) / len(test)),
                     math.sqrt(sum((r["rating"] - g) ** 2 for r, g in zip(test, guesses)) / len(test)))
    return out


def some_ratings(seed, n=600):
    rng = random.Random(seed)
    return [{"user_id": rng.randrange(40), "movie_id": rng.choice([1, rng.randrange(60)]), "week": rng.randrange(50),
             "genres": rng.choice(["Drama", "Comedy|Drama", "Horror"]), "rating": rng.randrange(1, 11) / 2,
             "year": rng.choice([1996, 1997, 1999, 2004])} for _ in range(n)]


SCHEMA = "user_id long, movie_id long, week long, genres string, rating double, year int"
COLUMNS = ["n_train", "n_scored", "n_new_user", "n_new_movie", "rmse_mean", "rmse_model"]


def test_years_by_hand(spark):
    rows = some_ratings(1)
    rows.append(rows[0] | {"movie_id": 999, "user_id": 999, "rating": 5.0, "year": 2004})
    found = {r["year"]: tuple(r[c] for c in COLUMNS) for r in yearly_errors(spark.createDataFrame(rows, SCHEMA), fx.FOUR_STAGES).collect()}
    want = expected_years(rows)
    assert found.keys() == want.keys()
    for year, values in want.items():
        assert found[year] == pytest.approx(values, rel=1e-9)


def test_later_years_change_nothing(spark):
    rows = some_ratings(2)
    whole, part = ({tuple(r) for r in yearly_errors(spark.createDataFrame(x, SCHEMA), fx.FOUR_STAGES).collect()}
                   for x in (rows, [r for r in rows if r["year"] < 2004]))
    assert len(part) == 2 and {tuple(round(v, 9) for v in r) for r in part} < {tuple(round(v, 9) for v in r) for r in whole}


def test_one_year_only(spark):
    assert yearly_errors(spark.createDataFrame(some_ratings(3, 5), SCHEMA).where("year = 1996"), fx.FOUR_STAGES).count() == 0
