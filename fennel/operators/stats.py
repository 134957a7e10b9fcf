"""Distribution summaries: histograms, quantiles, correlations, kernel densities, LOESS.

All operators aggregate in Spark. Grids and per-feature parameters are small tables
joined back with a broadcast (their size is set by the number of features and grid
points, not by the data).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def width_histogram(values: DataFrame, col: str, width: float, lo: float, hi: float,
                    count_name: str = "n") -> DataFrame:
    """Histogram with bins of ``width`` centred on multiples of it, closed on the right.

    A bin with centre c holds c - w/2 < x <= c + w/2. Values outside [lo, hi] are left
    out and reported as ``n_out`` on every row.
    """
    x = F.col(col)
    centre = (F.ceil((x - F.lit(width / 2)) / F.lit(width)) * F.lit(width))
    inside = (x >= lo) & (x <= hi)
    binned = values.select(F.when(inside, centre).alias("bin_center"), inside.alias("_in"))
    counts = binned.groupBy("bin_center", "_in").agg(F.count("*").alias("c"))
    n_out = counts.where(~F.col("_in")).agg(F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n_out"))
    return (counts.where(F.col("_in")).crossJoin(F.broadcast(n_out))
            .select(F.col("bin_center").cast("int").alias("bin_center"),
                    F.col("c").cast("bigint").alias(count_name), "n_out"))


def equal_bins(values: DataFrame, group_cols: list[str], col: str, n_bins: int = 30) -> DataFrame:
    """``n_bins`` equal-width bins per group, the first centred on the minimum.

    w = (max - min) / (n_bins - 1); value x goes to bin ceil((x - min)/w - 0.5), so bins
    are closed on the right; when w = 0 every value is in bin 0. Nulls are skipped.
    Returns group columns, bin, center, n.
    """
    x = F.col(col)
    present = values.where(x.isNotNull())
    ranges = present.groupBy(*group_cols).agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    ranges = ranges.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(n_bins - 1))
    joined = present.join(F.broadcast(ranges), group_cols) if group_cols else present.crossJoin(F.broadcast(ranges))
    b = F.when(F.col("_w") == 0, F.lit(0)).otherwise(
        F.ceil((x - F.col("_lo")) / F.col("_w") - F.lit(0.5))).cast("int")
    binned = joined.select(*group_cols, b.alias("bin"), "_lo", "_w")
    return (binned.groupBy(*group_cols, "bin", "_lo", "_w").agg(F.count("*").alias("n"))
            .select(*group_cols, "bin", (F.col("_lo") + F.col("bin") * F.col("_w")).alias("center"),
                    F.col("n").cast("bigint").alias("n")))


def pearson_from_moments(n: Column, sx: Column, sy: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    """Pearson correlation from sums; null for fewer than 2 rows or a constant side.

    Zero-variance sides give null instead of a divide-by-zero error.
    """
    cov = sxy - sx * sy / n
    vx = sxx - sx * sx / n
    vy = syy - sy * sy / n
    # Centred sums below rounding noise count as zero variance.
    tiny_x = vx <= F.abs(sxx) * F.lit(1e-12)
    tiny_y = vy <= F.abs(syy) * F.lit(1e-12)
    r = F.try_divide(cov, F.sqrt(vx * vy))
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return F.when((n < 2) | tiny_x | tiny_y, F.lit(None).cast("double")).otherwise(r)


def loess_quadratic(points: DataFrame, x: str, y: str, n_grid: int = 80, span: float = 0.75) -> DataFrame:
    """Local quadratic regression with tricube weights, evaluated on an even grid.

    At each grid point x0 the q = max(3, floor(span * m)) nearest points are weighted by
    (1 - (d/D)^3)^3 (D their largest distance) and y is fitted on 1, x, x^2 by weighted
    least squares; the trend is the fit at x0. The grid x points table is small
    (one row per distinct x, e.g. a week); the grid x points join is n_grid x m rows.
    Returns i (1..n_grid), x0, trend.
    """
    pts = points.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    stats = pts.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count("*").alias("m"))
    spark = points.sparkSession
    grid = spark.range(1, n_grid + 1).select(F.col("id").cast("int").alias("i"))
    grid = grid.crossJoin(F.broadcast(stats)).select(
        "i", (F.col("lo") + (F.col("i") - 1) * (F.col("hi") - F.col("lo")) / F.lit(n_grid - 1)).alias("x0"),
        F.greatest(F.lit(3), F.floor(F.lit(span) * F.col("m"))).alias("q"))
    pairs = grid.crossJoin(F.broadcast(pts)).withColumn("d", F.abs(F.col("x") - F.col("x0")))
    w_near = Window.partitionBy("i").orderBy("d", "x")
    near = pairs.withColumn("_r", F.row_number().over(w_near)).where(F.col("_r") <= F.col("q"))
    near = near.withColumn("dmax", F.max("d").over(Window.partitionBy("i")))
    u = F.col("x") - F.col("x0")  # centring at x0 keeps the normal equations well scaled
    w = F.when(F.col("dmax") > 0, F.pow(1 - F.pow(F.col("d") / F.col("dmax"), 3), 3)).otherwise(F.lit(1.0))
    near = near.withColumn("w", w).withColumn("u", u)
    m = near.groupBy("i", "x0").agg(
        *[F.sum(F.col("w") * F.pow(F.col("u"), k)).alias(f"s{k}") for k in range(5)],
        *[F.sum(F.col("w") * F.pow(F.col("u"), k) * F.col("y")).alias(f"t{k}") for k in range(3)])
    # Solve [[s0 s1 s2][s1 s2 s3][s2 s3 s4]] b = [t0 t1 t2] for b0 (the value at x0).
    s0, s1, s2, s3, s4 = (F.col(f"s{k}") for k in range(5))
    t0, t1, t2 = (F.col(f"t{k}") for k in range(3))
    det = s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2)
    det0 = t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)
    return m.select("i", "x0", F.try_divide(det0, det).alias("trend"))


def gaussian_kde(values: DataFrame, group_cols: list[str], range_cols: list[str], col: str,
                 n_grid: int = 512, min_distinct: int = 2) -> DataFrame:
    """Gaussian kernel density per group on an even grid over a (wider) range group.

    Bandwidth h = 0.9 * min(sd, IQR/1.34) * n^(-1/5) (sd when that minimum is 0). The grid
    runs from the min to the max of ``col`` over ``range_cols`` (a subset of the group
    columns, e.g. colour and feature), so groups sharing a range share grid points.
    density(x) = 1/(n h) * sum phi((x - v)/h). Values are first reduced to
    (group, value, count), then joined with the grid of the group: the work is
    distinct values x grid points, independent of repeated values.
    """
    v = F.col(col)
    present = values.where(v.isNotNull())
    params = present.groupBy(*group_cols).agg(
        F.count("*").alias("n"), F.stddev_samp(col).alias("sd"),
        F.percentile(col, F.array(F.lit(0.25), F.lit(0.75))).alias("qs"),
        F.count_distinct(col).alias("nd"))
    iqr = (F.col("qs")[1] - F.col("qs")[0]) / F.lit(1.34)
    lo_sd = F.least(F.col("sd"), iqr)
    h = F.lit(0.9) * F.when(lo_sd > 0, lo_sd).otherwise(F.col("sd")) * F.pow(F.col("n"), F.lit(-0.2))
    params = params.where(F.col("nd") >= min_distinct).select(*group_cols, "n", h.alias("h"))
    ranges = present.groupBy(*range_cols).agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    spark = values.sparkSession
    grid = spark.range(1, n_grid + 1).select(F.col("id").cast("int").alias("i"))
    gx = ranges.crossJoin(F.broadcast(grid)).select(
        *range_cols, "i", (F.col("lo") + (F.col("i") - 1) * (F.col("hi") - F.col("lo")) / F.lit(n_grid - 1)).alias("x"))
    counted = present.groupBy(*group_cols, col).agg(F.count("*").alias("c"))
    with_h = counted.join(F.broadcast(params), group_cols)
    joined = with_h.join(gx, range_cols)
    z = (F.col("x") - v) / F.col("h")
    phi = F.exp(-0.5 * z * z) / F.lit((2 * 3.141592653589793) ** 0.5)
    return (joined.groupBy(*group_cols, "i", "x").agg(
        (F.sum(F.col("c") * phi) / (F.first("n") * F.first("h"))).alias("density")))
