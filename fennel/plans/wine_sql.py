"""Reference SQL (DuckDB) for the wine profiling jobs and the stratified split."""

from __future__ import annotations

MEASURES = ["fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
            "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol"]
NUMERIC = MEASURES + ["quality"]

WINE_CTE = """
wine AS (
  SELECT *, CASE WHEN quality IN (3, 4) THEN 'low' WHEN quality IN (5, 6) THEN 'med'
                 WHEN quality IN (7, 8, 9) THEN 'high' ELSE CAST(quality AS VARCHAR) END AS quality_lvl
  FROM (SELECT *, 'red' AS colour FROM red_samples UNION ALL SELECT *, 'white' AS colour FROM white_samples)
)"""

_UNPIVOT = " UNION ALL ".join(
    f"SELECT colour, quality_lvl, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM wine" for c in NUMERIC)
LONG_CTE = WINE_CTE + f",\nlong AS ({_UNPIVOT})"

LOAD_WINE_SAMPLES_SQL = f"WITH {WINE_CTE}\nSELECT {', '.join(NUMERIC)}, colour, quality_lvl FROM wine"

WINE_NUMERIC_SUMMARY_SQL = f"""WITH {LONG_CTE}
SELECT feature, count(value) AS n, count(*) - count(value) AS n_null, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, avg(value) AS mean,
       quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM long GROUP BY feature"""

WINE_LEVEL_COUNTS_SQL = f"""WITH {WINE_CTE}
SELECT colour, quality, quality_lvl, count(*) AS n,
       count(*) / (SELECT count(*) FROM wine w2 WHERE w2.colour = wine.colour) AS share
FROM wine GROUP BY colour, quality, quality_lvl"""

_PAIRS = " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n_pairs, "
    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) < 2 "
    f"OR var_samp({a}) FILTER (WHERE {b} IS NOT NULL) = 0 OR var_samp({b}) FILTER (WHERE {a} IS NOT NULL) = 0 THEN NULL "
    f"ELSE corr({a}, {b}) END AS corr FROM wine"
    for a in NUMERIC for b in NUMERIC)
WINE_CORRELATION_MATRIX_SQL = f"WITH {WINE_CTE}\n{_PAIRS}"

WINE_FEATURE_HISTOGRAMS_SQL = f"""WITH {LONG_CTE},
r AS (SELECT feature, min(value) AS lo, (max(value) - min(value)) / 29 AS w FROM long WHERE value IS NOT NULL GROUP BY feature),
b AS (SELECT l.feature, CASE WHEN r.w = 0 THEN 0 ELSE CAST(ceil((l.value - r.lo) / r.w - 0.5) AS INTEGER) END AS bin, r.lo, r.w
      FROM long l JOIN r USING (feature) WHERE l.value IS NOT NULL)
SELECT feature, bin, lo + bin * w AS center, count(*) AS n FROM b GROUP BY feature, bin, lo, w ORDER BY feature, bin"""

_MEASURE_UNPIVOT = " UNION ALL ".join(
    f"SELECT colour, quality_lvl, '{c}' AS feature, {c} AS value FROM wine WHERE {c} IS NOT NULL" for c in MEASURES)

WINE_DENSITY_BY_LEVEL_SQL = f"""WITH {WINE_CTE},
long AS ({_MEASURE_UNPIVOT}),
params AS (
  SELECT colour, feature, quality_lvl, count(*) AS n,
         0.9 * CASE WHEN least(stddev_samp(value), (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) / 1.34) > 0
                    THEN least(stddev_samp(value), (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) / 1.34)
                    ELSE stddev_samp(value) END * pow(count(*), -0.2) AS h
  FROM long GROUP BY colour, feature, quality_lvl HAVING count(DISTINCT value) >= 2
),
ranges AS (SELECT colour, feature, min(value) AS lo, max(value) AS hi FROM long GROUP BY colour, feature),
grid AS (SELECT r.colour, r.feature, g.i, r.lo + (g.i - 1) * (r.hi - r.lo) / 511 AS x
         FROM ranges r, (SELECT unnest(range(1, 513)) AS i) g)
SELECT p.colour, p.feature, p.quality_lvl, CAST(g.i AS INTEGER) AS i, g.x,
       sum(exp(-0.5 * ((g.x - l.value) / p.h) * ((g.x - l.value) / p.h)) / sqrt(2 * pi())) / (p.n * p.h) AS density
FROM params p JOIN grid g USING (colour, feature)
JOIN long l ON l.colour = p.colour AND l.feature = p.feature AND l.quality_lvl = p.quality_lvl
GROUP BY p.colour, p.feature, p.quality_lvl, g.i, g.x, p.n, p.h"""

_KEY_TEXT = ", ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in NUMERIC)
SPLIT_CTE = WINE_CTE + f""",
occ AS (SELECT *, row_number() OVER (PARTITION BY {', '.join(NUMERIC)}, colour) AS copy FROM wine),
keyed AS (SELECT *, ('0x' || substr(md5(concat_ws('|', '1', 'wine', {_KEY_TEXT}, colour, CAST(copy AS VARCHAR))), 1, 15))::BIGINT AS k
          FROM occ),
split AS (SELECT * EXCLUDE (copy, k),
                 CASE WHEN row_number() OVER (PARTITION BY quality_lvl ORDER BY k)
                           <= ceil(0.8 * count(*) OVER (PARTITION BY quality_lvl) - 1e-9) THEN 'train' ELSE 'test' END AS side
          FROM keyed)"""

WINE_STRATIFIED_SPLIT_SQL = f"WITH {SPLIT_CTE}\nSELECT {', '.join(NUMERIC)}, colour, quality_lvl, side FROM split"

WINE_CLASS_WEIGHTS_SQL = f"""WITH {SPLIT_CTE},
t AS (SELECT * FROM split WHERE side = 'train'),
p AS (SELECT count(*) FILTER (WHERE quality_lvl = 'low') / count(*) AS p_low FROM t)
SELECT quality_lvl, count(*) AS n,
       CASE WHEN quality_lvl = 'low' THEN (CASE WHEN (SELECT p_low FROM p) = 0 THEN NULL ELSE 1 / (SELECT p_low FROM p) END)
            WHEN quality_lvl IN ('med', 'high') THEN (CASE WHEN (SELECT p_low FROM p) = 1 THEN NULL ELSE 1 / (1 - (SELECT p_low FROM p)) END)
       END AS weight
FROM t GROUP BY quality_lvl"""
