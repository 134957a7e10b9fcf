"""Reference SQL (DuckDB dialect) for the rating jobs, used by the tests as an oracle.

Each constant is a complete query over the raw tables ``movie_lines``, ``rating_log``
registered as views; it restates a job's definition independently of the Spark code.
Draws use the same MD5 row key as :mod:`fennel.functions.hashing`, so split
membership is reproduced exactly. The connection must use ``SET TimeZone='UTC'``.
"""

from __future__ import annotations

CATALOGUE_CTE = r"""
ml AS (
  SELECT line_no, line, regexp_replace(line, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS text
  FROM movie_lines
), cut AS (
  SELECT line_no, line, text, strpos(text, '::') AS p1 FROM ml WHERE length(text) > 0
), parts AS (
  SELECT line_no, line, p1,
         CASE WHEN p1 > 0 THEN substr(text, 1, p1 - 1) END AS id_text,
         CASE WHEN p1 > 0 THEN substr(text, p1 + 2) END AS rest
  FROM cut
), parts2 AS (
  SELECT line_no, line, p1, id_text,
         CASE WHEN strpos(rest, '::') > 0 THEN substr(rest, 1, strpos(rest, '::') - 1) ELSE rest END AS title,
         CASE WHEN strpos(rest, '::') > 0 THEN substr(rest, strpos(rest, '::') + 2) ELSE '' END AS genres
  FROM parts
), accepted AS (
  SELECT line_no, TRY_CAST(id_text AS BIGINT) AS movie_id, title, genres
  FROM parts2
  WHERE p1 > 0 AND regexp_full_match(id_text, '-?[0-9]+') AND TRY_CAST(id_text AS BIGINT) IS NOT NULL
), catalogue AS (
  SELECT movie_id, arg_min(title, line_no) AS title, arg_min(genres, line_no) AS genres,
         min(line_no) AS line_no
  FROM accepted GROUP BY movie_id
)"""

FACT_CTE = CATALOGUE_CTE + r""",
valid AS (
  SELECT DISTINCT user_id, movie_id, rating, rated_at, loaded_at FROM rating_log
  WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)
    AND movie_id IN (SELECT movie_id FROM catalogue)
), fact AS (
  SELECT v.user_id, v.movie_id, v.rating, to_timestamp(v.rated_at) AS rated_at, v.loaded_at,
         c.title, c.genres, v.rated_at AS rated_s
  FROM valid v JOIN catalogue c USING (movie_id)
)"""


def _draw(source: str, name: str, salt: str, p: float) -> str:
    """Quartile strata on rating, then exactly ceil(p*n) lowest MD5 keys per stratum."""
    return rf"""
{name}_cuts AS (
  SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS c FROM {source}
), {name}_keyed AS (
  SELECT s.*,
         len(list_filter(c[2:], lambda x: x < s.rating)) + 1 AS stratum,
         ('0x' || substr(md5(concat_ws('|', '1', '{salt}', CAST(s.user_id AS VARCHAR),
             CAST(s.movie_id AS VARCHAR), CAST(s.rating AS VARCHAR),
             CAST(epoch_us(s.rated_at) AS VARCHAR), CAST(epoch_us(s.loaded_at) AS VARCHAR))), 1, 15))::BIGINT AS k
  FROM {source} s, {name}_cuts
), {name}_drawn AS (
  SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY k, user_id, movie_id, rating, rated_at, loaded_at)
            <= ceil({p} * count(*) OVER (PARTITION BY stratum) - 1e-9) AS drawn
  FROM {name}_keyed
)"""


SPLIT_CTE = FACT_CTE + "," + _draw("fact", "h", "holdout", 0.1) + r""",
holdout AS (
  SELECT d.* EXCLUDE (stratum, k, drawn),
         CASE WHEN d.drawn
                   AND d.user_id IN (SELECT user_id FROM h_drawn WHERE NOT drawn)
                   AND d.movie_id IN (SELECT movie_id FROM h_drawn WHERE NOT drawn)
              THEN 'validation' ELSE 'main' END AS side
  FROM h_drawn d
), main AS (SELECT * EXCLUDE (side) FROM holdout WHERE side = 'main'),
   validation AS (SELECT * EXCLUDE (side) FROM holdout WHERE side = 'validation'),
""" + _draw("main", "t", "train_test", 0.8) + r""",
train_test AS (
  SELECT d.* EXCLUDE (stratum, k, drawn),
         CASE WHEN d.drawn THEN 'train'
              WHEN d.user_id IN (SELECT user_id FROM t_drawn WHERE drawn)
                   AND d.movie_id IN (SELECT movie_id FROM t_drawn WHERE drawn) THEN 'test'
              ELSE 'dropped' END AS side
  FROM t_drawn d
), train AS (SELECT * EXCLUDE (side) FROM train_test WHERE side = 'train'),
   test AS (SELECT * EXCLUDE (side) FROM train_test WHERE side = 'test')"""

WEEK_EXPR = "(DATE '1970-01-01' + CAST(3 + 7 * floor((rated_s + 43200) / 604800) AS INTEGER))"
YEAR_EXPR = """(CASE WHEN rated_s - epoch(make_date(year(DATE '1970-01-01' + CAST(floor(rated_s / 86400) AS INTEGER)), 1, 1))
      < epoch(make_date(year(DATE '1970-01-01' + CAST(floor(rated_s / 86400) AS INTEGER)) + 1, 1, 1)) - rated_s
 THEN make_date(year(DATE '1970-01-01' + CAST(floor(rated_s / 86400) AS INTEGER)), 1, 1)
 ELSE make_date(year(DATE '1970-01-01' + CAST(floor(rated_s / 86400) AS INTEGER)) + 1, 1, 1) END)"""

_KEYS = {"movie": "movie_id", "user": "user_id", "week": "week", "year": "year_start", "genre": "genres"}


def effects_cte(stages: list[str], lambdas: list[float], fit_rows: str = "train",
                score_rows: str = "test", clamp: bool = False) -> str:
    """Rows x penalty form of the staged effects, ending in CTE ``pred(lambda, rating, p)``."""
    grid = ", ".join(f"({lam!r})" for lam in lambdas)
    parts = [f"grid(pen) AS (VALUES {grid})",
             f"fit_rows AS (SELECT *, {WEEK_EXPR} AS week, {YEAR_EXPR} AS year_start FROM {fit_rows})",
             f"score_rows AS (SELECT *, {WEEK_EXPR} AS week, {YEAR_EXPR} AS year_start FROM {score_rows})",
             "mu AS (SELECT avg(rating) AS mu FROM fit_rows)",
             "r0 AS (SELECT f.*, g.pen, f.rating - mu.mu AS r FROM fit_rows f, grid g, mu)"]
    for i, st in enumerate(stages, start=1):
        key = _KEYS[st]
        parts.append(f"e{i} AS (SELECT pen, {key}, sum(r) / (count(*) + pen) AS b "
                     f"FROM r{i - 1} GROUP BY pen, {key})")
        parts.append(f"r{i} AS (SELECT r{i - 1}.* REPLACE (r{i - 1}.r - e{i}.b AS r) "
                     f"FROM r{i - 1} JOIN e{i} USING (pen, {key}))")
    joins = " ".join(f"LEFT JOIN e{i} ON e{i}.pen = g.pen AND e{i}.{_KEYS[st]} = s.{_KEYS[st]}"
                     for i, st in enumerate(stages, start=1))
    total = " + ".join(["mu.mu"] + [f"e{i}.b" for i in range(1, len(stages) + 1)])
    pexpr = f"({total})"
    if clamp:
        pexpr = f"CASE WHEN {pexpr} IS NULL THEN NULL WHEN {pexpr} < 0 THEN 0.0 WHEN {pexpr} > 5 THEN 5.0 ELSE {pexpr} END"
    parts.append(f"pred AS (SELECT g.pen, s.*, {pexpr} AS p FROM score_rows s CROSS JOIN grid g CROSS JOIN mu {joins})")
    return ",\n".join(parts)


def rmse_select(extra: str = "") -> str:
    return ("SELECT pen, CASE WHEN count(*) FILTER (WHERE p IS NULL) > 0 THEN NULL "
            "ELSE sqrt(avg((rating - p) * (rating - p))) END AS rmse, "
            "count(*) AS n_test, count(*) FILTER (WHERE p IS NULL) AS n_missing" + extra +
            " FROM pred GROUP BY pen")


def _rmse_sql(stages: list[str], lambdas=(0.0,), cols="rmse, n_test, n_missing") -> str:
    return (f"WITH {SPLIT_CTE},\n{effects_cte(stages, list(lambdas))},\n"
            f"scored AS ({rmse_select()})\nSELECT {cols} FROM scored ORDER BY pen")


QUARTERS = [i / 4 for i in range(41)]
UNITS = [float(i) for i in range(11)]
FOUR = ["movie", "user", "week", "genre"]

PARSE_MOVIE_LINES_SQL = f"WITH {CATALOGUE_CTE}\nSELECT movie_id, title, genres, line_no FROM catalogue"

LOAD_RATINGS_SQL = (f"WITH {FACT_CTE}\nSELECT user_id, movie_id, rating, rated_at, loaded_at, title, genres "
                    "FROM fact")

INGEST_REJECT_COUNTS_SQL = f"""WITH {CATALOGUE_CTE},
tagged AS (
  SELECT l.*, CASE WHEN rating IS NULL THEN 'null_rating'
                   WHEN NOT (rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)) THEN 'bad_rating'
                   WHEN movie_id NOT IN (SELECT movie_id FROM catalogue) THEN 'unknown_movie'
                   WHEN row_number() OVER (PARTITION BY user_id, movie_id, rating, rated_at, loaded_at) > 1 THEN 'repeat'
                   ELSE 'ok' END AS reason
  FROM rating_log l
), reasons(reason, ord) AS (VALUES ('null_rating', 0), ('bad_rating', 1), ('unknown_movie', 2), ('repeat', 3), ('ok', 4))
SELECT r.reason, count(t.reason) AS n, count(t.reason) / (SELECT count(*) FROM rating_log) AS share
FROM reasons r LEFT JOIN tagged t USING (reason) GROUP BY r.reason, r.ord ORDER BY r.ord"""

HOLDOUT_SPLIT_SQL = (f"WITH {SPLIT_CTE}\nSELECT user_id, movie_id, rating, rated_at, loaded_at, title, "
                     "genres, side FROM holdout")

TRAIN_TEST_SPLIT_SQL = (f"WITH {SPLIT_CTE}\nSELECT user_id, movie_id, rating, rated_at, loaded_at, title, "
                        "genres, side FROM train_test")

RMSE_NAIVE_SQL = _rmse_sql([])
RMSE_MOVIE_SQL = _rmse_sql(["movie"])
RMSE_MOVIE_USER_SQL = _rmse_sql(["movie", "user"])
RMSE_MOVIE_USER_WEEK_SQL = _rmse_sql(["movie", "user", "week"])
RMSE_ALL_EFFECTS_SQL = _rmse_sql(FOUR)
REGULARISED_MOVIE_RMSE_SQL = _rmse_sql(["movie"], (3.0,), 'pen AS "lambda", rmse, n_test, n_missing')
LAMBDA_SWEEP_MOVIE_SQL = _rmse_sql(["movie"], QUARTERS, 'pen AS "lambda", rmse')
LAMBDA_SWEEP_MOVIE_USER_SQL = _rmse_sql(["movie", "user"], QUARTERS, 'pen AS "lambda", rmse')
LAMBDA_SWEEP_ALL_EFFECTS_SQL = _rmse_sql(FOUR, UNITS, 'pen AS "lambda", rmse')

BEST_LAMBDA_SQL = (f"WITH {SPLIT_CTE},\n{effects_cte(FOUR, UNITS)},\nscored AS ({rmse_select()})\n"
                   "SELECT min(pen) FILTER (WHERE rmse = (SELECT min(rmse) FROM scored)) AS \"lambda\", "
                   "min(rmse) AS rmse FROM scored")

YEAR_EFFECT_VARIANT_SQL = (f"WITH {SPLIT_CTE},\n{effects_cte(['movie', 'user', 'year', 'genre'], UNITS)},\n"
                           f"scored AS ({rmse_select(', min(p) AS min_pred, max(p) AS max_pred')})\n"
                           "SELECT pen AS \"lambda\", rmse, min_pred, max_pred FROM scored ORDER BY pen")


def _report_sql() -> str:
    methods = [("naive", []), ("movie", ["movie"]), ("movie_user", ["movie", "user"]),
               ("movie_user_week", ["movie", "user", "week"]), ("movie_user_week_genre", FOUR)]
    selects = []
    for m, st in methods:
        selects.append(f"(WITH {effects_cte(st, [0.0])}, scored AS ({rmse_select()}) "
                       f"SELECT '{m}' AS method, rmse, n_missing, n_test FROM scored)")
    selects.append(f"(WITH {effects_cte(FOUR, UNITS)}, scored AS ({rmse_select()}), "
                   "pick AS (SELECT coalesce((SELECT pen FROM scored WHERE rmse IS NOT NULL "
                   "ORDER BY rmse, pen LIMIT 1), 0.0) AS pen) "
                   "SELECT 'regularised' AS method, rmse, n_missing, n_test FROM scored "
                   "WHERE pen = (SELECT pen FROM pick))")
    return f"WITH {SPLIT_CTE}\n" + "\nUNION ALL\n".join(selects)


EFFECTS_MODEL_REPORT_SQL = _report_sql()

# The best penalty; 0 (plain means) when every penalty scored null.
_BEST = (f"best AS (SELECT coalesce((SELECT pen FROM (WITH {effects_cte(FOUR, UNITS)}, scored AS ({rmse_select()}) "
         "SELECT pen, rmse FROM scored) WHERE rmse IS NOT NULL ORDER BY rmse, pen LIMIT 1), 0.0) AS pen)")


def _final_cte(clamp: bool) -> str:
    """Four effects refitted on main at the best penalty, scored on validation."""
    body = effects_cte(FOUR, [0.0], fit_rows="main", score_rows="validation", clamp=clamp)
    # Replace the fixed grid by the chosen penalty.
    body = body.replace("grid(pen) AS (VALUES (0.0))", "grid AS (SELECT pen FROM best)")
    return body


FINAL_MODEL_RMSE_SQL = (f"WITH {SPLIT_CTE},\n{_BEST},\n{_final_cte(True)}\n"
                        "SELECT pen AS \"lambda\", CASE WHEN count(*) FILTER (WHERE p IS NULL) > 0 THEN NULL "
                        "ELSE sqrt(avg((rating - p) * (rating - p))) END AS rmse, count(*) AS n_validation, "
                        "count(*) FILTER (WHERE p IS NULL) AS n_missing, min(p) AS min_pred, max(p) AS max_pred "
                        "FROM pred GROUP BY pen")

VALIDATION_PREDICTIONS_SQL = (f"WITH {SPLIT_CTE},\n{_BEST},\n{_final_cte(True)}\n"
                              "SELECT user_id, movie_id, rated_at, loaded_at, rating, p AS pred, "
                              "rating - p AS residual FROM pred")

PREDICTION_RANGE_SQL = (f"WITH {SPLIT_CTE},\n{_BEST},\n{_final_cte(False)}\n"
                        "SELECT min(p) AS min_pred, max(p) AS max_pred, count(*) FILTER (WHERE p < 0) AS n_below, "
                        "count(*) FILTER (WHERE p > 5) AS n_above, count(*) FILTER (WHERE p IS NULL) AS n_null FROM pred")

FINAL_EFFECT_TABLES_SQL = (f"WITH {SPLIT_CTE},\n{_BEST},\n{_final_cte(False)}\n"
                           "SELECT 'mean' AS stage, NULL::BIGINT AS movie_id, NULL::BIGINT AS user_id, NULL::DATE AS week, "
                           "NULL::VARCHAR AS genres, mu AS effect, (SELECT count(*) FROM main) AS n, "
                           "(SELECT pen FROM best) AS \"lambda\" FROM mu\n"
                           "UNION ALL SELECT 'movie', movie_id, NULL, NULL, NULL, b, "
                           "(SELECT count(*) FROM main m WHERE m.movie_id = e1.movie_id), pen FROM e1\n"
                           "UNION ALL SELECT 'user', NULL, user_id, NULL, NULL, b, "
                           "(SELECT count(*) FROM main m WHERE m.user_id = e2.user_id), pen FROM e2\n"
                           "UNION ALL SELECT 'week', NULL, NULL, week, NULL, b, "
                           "(SELECT count(*) FROM fit_rows m WHERE m.week = e3.week), pen FROM e3\n"
                           "UNION ALL SELECT 'genre', NULL, NULL, NULL, genres, b, "
                           "(SELECT count(*) FROM main m WHERE m.genres = e4.genres), pen FROM e4")

_MOVIE_SUMS = ("msum AS (SELECT movie_id, count(*) AS n, sum(rating - (SELECT avg(rating) FROM train)) AS s "
               "FROM train GROUP BY movie_id)")

RAW_VS_REGULARISED_EFFECTS_SQL = (f"WITH {SPLIT_CTE},\n{_MOVIE_SUMS}\n"
                                  "SELECT movie_id, s / n AS original, s / (n + 3) AS regularised, n, sqrt(n) AS sqrt_n "
                                  "FROM msum")


def _ranked_sql(penalty: float, largest: bool) -> str:
    direction = "DESC" if largest else "ASC"
    return (f"WITH {SPLIT_CTE},\n{_MOVIE_SUMS},\n"
            f"b AS (SELECT movie_id, s / (n + {penalty}) AS b_m, n FROM msum)\n"
            f"SELECT CAST(row_number() OVER (ORDER BY b_m {direction}, movie_id) AS INTEGER) AS rank, "
            f"b.movie_id, c.title, b.b_m, b.n FROM b LEFT JOIN catalogue c USING (movie_id) "
            f"ORDER BY b_m {direction}, movie_id LIMIT 10")


BEST_MOVIE_EFFECTS_SQL = _ranked_sql(0.0, True)
WORST_MOVIE_EFFECTS_SQL = _ranked_sql(0.0, False)
BEST_REGULARISED_EFFECTS_SQL = _ranked_sql(3.0, True)
WORST_REGULARISED_EFFECTS_SQL = _ranked_sql(3.0, False)

TOP_ABSOLUTE_RESIDUALS_SQL = (f"WITH {SPLIT_CTE},\n{effects_cte(['movie'], [0.0])}\n"
                              "SELECT CAST(row_number() OVER (ORDER BY abs(rating - p) DESC, movie_id, user_id, rated_at, loaded_at) AS INTEGER) AS rank, "
                              "user_id, movie_id, title, rating, rating - p AS residual FROM pred "
                              "ORDER BY abs(rating - p) DESC, movie_id, user_id, rated_at, loaded_at LIMIT 10")

MERGE_RATING_DROP_SQL = FACT_CTE + r""",
lines AS (
  SELECT drop_id, batch_no, regexp_replace(line, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS text FROM rating_drop
), firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY text ORDER BY batch_no, drop_id) AS copy FROM lines) WHERE copy = 1
), dcut AS (SELECT drop_id, batch_no, string_split(text, '::') AS p FROM firsts WHERE length(text) > 0),
parsed AS (
  SELECT drop_id, batch_no, CAST(p[1] AS BIGINT) AS user_id, CAST(p[2] AS BIGINT) AS movie_id,
         CAST(p[3] AS DOUBLE) AS rating, CAST(p[4] AS BIGINT) AS epoch
  FROM dcut
  WHERE len(p) = 4 AND regexp_full_match(p[1], '-?[0-9]+') AND regexp_full_match(p[2], '-?[0-9]+')
    AND regexp_full_match(p[3], '[0-9]+(\.[0-9]+)?') AND regexp_full_match(p[4], '-?[0-9]+')
), good AS (
  SELECT * FROM parsed WHERE rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)
    AND movie_id IN (SELECT movie_id FROM catalogue)
), candidates AS (
  SELECT user_id, movie_id, rating, rated_s AS t, 0 AS is_drop, -1 AS batch_no, -1 AS drop_id FROM fact
  UNION ALL SELECT user_id, movie_id, rating, epoch, 1, batch_no, drop_id FROM good
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY t DESC, is_drop DESC, batch_no DESC, drop_id DESC, rating DESC) AS rn
  FROM candidates
)
SELECT user_id, movie_id, rating, to_timestamp(t) AS rated_at, CASE WHEN is_drop = 1 THEN 'drop' ELSE 'log' END AS source
FROM ranked WHERE rn = 1"""
MERGE_RATING_DROP_SQL = "WITH " + MERGE_RATING_DROP_SQL

CATALOGUE_REJECT_LINES_SQL = f"""WITH {CATALOGUE_CTE}
SELECT line_no, line, CASE WHEN p1 = 0 THEN 'no_separator' ELSE 'bad_id' END AS reason FROM parts2
WHERE NOT (p1 > 0 AND regexp_full_match(id_text, '-?[0-9]+') AND TRY_CAST(id_text AS BIGINT) IS NOT NULL)
UNION ALL
SELECT p.line_no, p.line, 'repeated_id' FROM parts2 p JOIN accepted a USING (line_no)
JOIN catalogue c ON c.movie_id = a.movie_id WHERE a.line_no <> c.line_no
ORDER BY line_no"""

RATING_DROP_QUARANTINE_COUNTS_SQL = f"""WITH {CATALOGUE_CTE},
lines AS (
  SELECT drop_id, batch_no, text, string_split(text, '::') AS p,
         row_number() OVER (PARTITION BY text ORDER BY batch_no, drop_id) AS copy
  FROM (SELECT drop_id, batch_no, regexp_replace(line, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') AS text
        FROM rating_drop)
), typed AS (
  SELECT *, CASE WHEN regexp_full_match(p[3], '[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(p[3] AS DOUBLE) END AS rating
  FROM lines
), tagged AS (
  SELECT CASE WHEN length(text) = 0 THEN 'empty'
              WHEN len(p) <> 4 THEN 'field_count'
              WHEN NOT regexp_full_match(p[1], '-?[0-9]+') OR TRY_CAST(p[1] AS BIGINT) IS NULL THEN 'bad_user'
              WHEN NOT regexp_full_match(p[2], '-?[0-9]+') OR TRY_CAST(p[2] AS BIGINT) IS NULL THEN 'bad_movie'
              WHEN rating IS NULL OR NOT (rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)) THEN 'bad_rating'
              WHEN NOT regexp_full_match(p[4], '-?[0-9]+') OR TRY_CAST(p[4] AS BIGINT) IS NULL THEN 'bad_time'
              WHEN TRY_CAST(p[2] AS BIGINT) NOT IN (SELECT movie_id FROM catalogue) THEN 'unknown_movie'
              WHEN copy > 1 THEN 'repeat' ELSE 'ok' END AS reason
  FROM typed
), reasons(reason, ord) AS (VALUES ('empty', 0), ('field_count', 1), ('bad_user', 2), ('bad_movie', 3),
  ('bad_rating', 4), ('bad_time', 5), ('unknown_movie', 6), ('repeat', 7), ('ok', 8))
SELECT r.reason, count(t.reason) AS n, count(t.reason) / (SELECT count(*) FROM rating_drop) AS share
FROM reasons r LEFT JOIN tagged t USING (reason) GROUP BY r.reason, r.ord ORDER BY r.ord"""
