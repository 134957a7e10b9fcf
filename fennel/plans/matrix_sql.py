"""Reference SQL (DuckDB) for the relational rating-matrix jobs; see :mod:`ratings_sql`."""

from __future__ import annotations

from fennel.plans.ratings_sql import FACT_CTE

PAIRS_CTE = FACT_CTE + """,
pairs AS (
  SELECT user_id, movie_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                 ORDER BY rated_at DESC, loaded_at DESC, rating DESC) AS rn FROM fact)
  WHERE rn = 1
)"""

CORE_CTE = PAIRS_CTE + """,
step1 AS (SELECT * FROM pairs WHERE movie_id IN (SELECT movie_id FROM pairs GROUP BY movie_id HAVING count(*) >= 50)),
core AS (SELECT * FROM step1 WHERE user_id IN (SELECT user_id FROM step1 GROUP BY user_id HAVING count(*) >= 50)),
r1 AS (SELECT user_id, movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS r1 FROM core),
centred AS (SELECT user_id, movie_id, r1 - avg(r1) OVER (PARTITION BY movie_id) AS residual FROM r1),
top10 AS (SELECT movie_id FROM centred GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 10)"""

TOP_MOVIE_RATING_GRID_SQL = PAIRS_CTE + """,
top5 AS (SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS pos
         FROM pairs GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 5)
SELECT p.user_id,
       max(CASE WHEN t.pos = 1 THEN p.rating END) AS movie_1, max(CASE WHEN t.pos = 2 THEN p.rating END) AS movie_2,
       max(CASE WHEN t.pos = 3 THEN p.rating END) AS movie_3, max(CASE WHEN t.pos = 4 THEN p.rating END) AS movie_4,
       max(CASE WHEN t.pos = 5 THEN p.rating END) AS movie_5
FROM pairs p LEFT JOIN top5 t USING (movie_id) GROUP BY p.user_id"""
TOP_MOVIE_RATING_GRID_SQL = "WITH " + TOP_MOVIE_RATING_GRID_SQL

DENSE_CORE_RATINGS_SQL = f"WITH {CORE_CTE}\nSELECT user_id, movie_id, rating FROM core"

DOUBLE_CENTRED_RATINGS_SQL = f"WITH {CORE_CTE}\nSELECT user_id, movie_id, residual FROM centred"

MOVIE_PAIR_CORRELATIONS_SQL = f"""WITH {CORE_CTE},
chosen AS (SELECT * FROM centred WHERE movie_id IN (SELECT movie_id FROM top10)),
pairs2 AS (SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, a.residual AS x, b.residual AS y
           FROM chosen a JOIN chosen b ON a.user_id = b.user_id AND a.movie_id < b.movie_id),
grid AS (SELECT a.movie_id AS movie_a, b.movie_id AS movie_b FROM top10 a, top10 b WHERE a.movie_id < b.movie_id)
SELECT g.movie_a, g.movie_b, count(p.x) AS n_common,
       CASE WHEN count(p.x) < 2 OR var_samp(p.x) = 0 OR var_samp(p.y) = 0 THEN NULL ELSE corr(p.x, p.y) END AS corr
FROM grid g LEFT JOIN pairs2 p USING (movie_a, movie_b) GROUP BY g.movie_a, g.movie_b"""
