"""Reference SQL (DuckDB) for the descriptive rating jobs; see :mod:`ratings_sql`."""

from __future__ import annotations

from fennel.plans.ratings_sql import FACT_CTE, WEEK_EXPR

RATING_SHAPE_COUNTS_SQL = f"""WITH {FACT_CTE}
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT (user_id, movie_id)) AS n_pairs, count(DISTINCT genres) AS n_genres FROM fact"""

RATING_VALUE_COUNTS_SQL = f"""WITH {FACT_CTE}
SELECT rating, count(*) AS n, count(*) / (SELECT count(*) FROM fact) AS share FROM fact GROUP BY rating ORDER BY rating"""

MOST_RATED_MOVIES_SQL = f"""WITH {FACT_CTE},
counts AS (SELECT movie_id, count(*) AS n FROM fact GROUP BY movie_id),
ranked AS (SELECT *, rank() OVER (ORDER BY n DESC) AS r FROM counts)
SELECT r.movie_id, c.title, r.n FROM ranked r LEFT JOIN catalogue c USING (movie_id) WHERE r <= 5"""

WEEKLY_MEAN_RATING_SQL = f"""WITH {FACT_CTE}
SELECT {WEEK_EXPR} AS week, avg(rating) AS mean_rating, count(*) AS n FROM fact GROUP BY 1 ORDER BY 1"""

USER_ACTIVITY_BY_YEAR_SQL = f"""WITH {FACT_CTE}
SELECT year(DATE '1970-01-01' + CAST(floor(rated_s / 86400) AS INTEGER)) AS year, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
FROM fact GROUP BY 1 ORDER BY 1"""

GENRE_MEAN_SD_BOUNDS_SQL = f"""WITH {FACT_CTE},
g AS (SELECT genres, count(*) AS n, avg(rating) AS mean, stddev_samp(rating) AS sd FROM fact GROUP BY genres)
SELECT genres, n, mean, sd, mean - sd AS lower, mean + sd AS upper FROM g
WHERE n > 0.005 * (SELECT count(*) FROM fact)"""


def _width_hist(key: str, label: str) -> str:
    return f"""WITH {FACT_CTE},
c AS (SELECT {key}, count(*) AS n FROM fact GROUP BY {key})
SELECT CAST(ceil((n - 10) / 20) * 20 AS INTEGER) AS bin_center, count(*) AS {label},
       (SELECT count(*) FROM c WHERE n > 1000 OR n < 0) AS n_out
FROM c WHERE n BETWEEN 0 AND 1000 GROUP BY 1 ORDER BY 1"""


RATINGS_PER_MOVIE_HISTOGRAM_SQL = _width_hist("movie_id", "movies")
RATINGS_PER_USER_HISTOGRAM_SQL = _width_hist("user_id", "users")

LOG_COUNT_HISTOGRAMS_SQL = f"""WITH {FACT_CTE},
x AS (SELECT 'movie' AS entity, log10(count(*)) AS x FROM fact GROUP BY movie_id
      UNION ALL SELECT 'user', log10(count(*)) FROM fact GROUP BY user_id),
r AS (SELECT entity, min(x) AS lo, (max(x) - min(x)) / 29 AS w FROM x GROUP BY entity),
b AS (SELECT x.entity, CASE WHEN r.w = 0 THEN 0 ELSE CAST(ceil((x.x - r.lo) / r.w - 0.5) AS INTEGER) END AS bin, r.lo, r.w
      FROM x JOIN r USING (entity))
SELECT entity, bin, lo + bin * w AS center_log10, count(*) AS keys FROM b GROUP BY entity, bin, lo, w ORDER BY entity, bin"""

STREAM_WEEKLY_MEAN_RATING_SQL = f"""WITH {FACT_CTE}
SELECT {WEEK_EXPR} AS week, count(*) AS n, avg(rating) AS mean_rating FROM fact GROUP BY 1 ORDER BY 1"""
