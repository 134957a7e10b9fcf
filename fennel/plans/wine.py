"""Wine jobs: unified table, profiling, densities, stratified split and class weights."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fennel import store
from fennel.operators import stats
from fennel.operators.split import exact_stratified_draw, with_occurrence
from fennel.sources import wine as src

SPLIT_P = 0.8
SEED = 1


def _path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def load_wine_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Both colours in one table with colour and three-level grade (written once)."""
    def build():
        return src.unify({"red": src.read_samples(spark, _path(folder, "red_samples")),
                          "white": src.read_samples(spark, _path(folder, "white_samples"))})
    return store.materialise(spark, "wine", store.source_key(folder), build)


def _long(df: DataFrame) -> DataFrame:
    return df.unpivot(["colour", "quality_lvl"], src.NUMERIC, "feature", "value").withColumn(
        "value", F.col("value").cast("double"))


def wine_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per numeric column: count, nulls, min, quartiles, median, mean, max (type-7 quantiles)."""
    long = _long(load_wine_samples(spark, folder))
    v = F.col("value")
    s = long.groupBy("feature").agg(
        F.count(v).alias("n"), F.count_if(v.isNull()).cast("bigint").alias("n_null"),
        F.min(v).alias("min"), F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
        F.avg(v).alias("mean"), F.max(v).alias("max"))
    return s.select("feature", "n", "n_null", "min", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    "mean", F.col("q")[2].alias("q3"), "max")


def wine_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per colour and quality score with grade and share of the colour."""
    w = load_wine_samples(spark, folder)
    c = w.groupBy("colour", "quality", "quality_lvl").agg(F.count("*").alias("n"))
    tot = w.groupBy("colour").agg(F.count("*").alias("_t"))
    return c.join(F.broadcast(tot), "colour").select(
        "colour", "quality", "quality_lvl", "n", (F.col("n") / F.col("_t")).alias("share"))


def wine_correlation_matrix(spark: SparkSession, folder: str, group_size: int = 3) -> DataFrame:
    """Pairwise-complete Pearson correlation of every ordered pair of numeric columns.

    Moment sums of the unordered pairs are aggregates over the table, computed in a few
    passes of ``group_size`` leading columns each (smaller generated code than one
    78-pair aggregate); each pair then yields both ordered rows.
    """
    w = load_wine_samples(spark, folder)
    pairs = list(combinations_with_replacement(range(len(src.NUMERIC)), 2))
    parts = []
    for start in range(0, len(src.NUMERIC), group_size):
        chunk = [(i, j) for i, j in pairs if start <= i < start + group_size]
        aggs = []
        for i, j in chunk:
            a, b = F.col(src.NUMERIC[i]).cast("double"), F.col(src.NUMERIC[j]).cast("double")
            both = a.isNotNull() & b.isNotNull()
            x, y = F.when(both, a), F.when(both, b)
            aggs += [F.count(x).alias(f"n_{i}_{j}"), F.sum(x).alias(f"sx_{i}_{j}"), F.sum(y).alias(f"sy_{i}_{j}"),
                     F.sum(x * x).alias(f"sxx_{i}_{j}"), F.sum(y * y).alias(f"syy_{i}_{j}"),
                     F.sum(x * y).alias(f"sxy_{i}_{j}")]
        cells = []
        for i, j in chunk:
            m = [F.col(f"{k}_{i}_{j}") for k in ("n", "sx", "sy", "sxx", "syy", "sxy")]
            r = stats.pearson_from_moments(*m)
            if i == j:
                r = F.when(r.isNotNull(), F.lit(1.0))
            for a, b in sorted({(i, j), (j, i)}):
                cells.append(F.struct(F.lit(src.NUMERIC[a]).alias("feature_a"), F.lit(src.NUMERIC[b]).alias("feature_b"),
                                      m[0].cast("bigint").alias("n_pairs"), r.alias("corr")))
        parts.append(w.agg(*aggs).select(F.inline(F.array(*cells))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def wine_feature_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty equal-width bins per numeric column, nulls skipped."""
    return stats.equal_bins(_long(load_wine_samples(spark, folder)), ["feature"], "value", 30).orderBy("feature", "bin")


def wine_density_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density per colour, measure and grade on 512 points of the colour's range."""
    long = load_wine_samples(spark, folder).unpivot(["colour", "quality_lvl"], src.MEASURES, "feature", "value")
    d = stats.gaussian_kde(long, ["colour", "feature", "quality_lvl"], ["colour", "feature"], "value", 512)
    return d.select("colour", "feature", "quality_lvl", "i", "x", "density")


def split_table(spark: SparkSession, folder: str, p: float = SPLIT_P, seed: int = SEED,
                complete: bool = False) -> DataFrame:
    """Unified wines with side 'train' / 'test': exactly ceil(p*n) train rows per grade.

    With ``complete``, wines with a null measure are left out before the split.
    """
    def build():
        wines = load_wine_samples(spark, folder)
        w = with_occurrence(wines.dropna(subset=src.NUMERIC) if complete else wines, src.NUMERIC + ["colour"], "copy")
        drawn = exact_stratified_draw(w, ["quality_lvl"], p, seed, src.NUMERIC + ["colour", "copy"], salt="wine")
        return drawn.withColumn("side", F.when(F.col("drawn"), "train").otherwise("test")).drop("drawn", "copy")
    return store.materialise(spark, "wine_split", store.source_key(folder, p, seed, complete), build)


def wine_stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Unified wines with their side of the 80/20 split stratified by grade."""
    return split_table(spark, folder).select(*src.NUMERIC, "colour", "quality_lvl", "side")


def class_weights(train: DataFrame) -> DataFrame:
    """Inverse-prevalence weights: low rows 1/p_low, med and high rows 1/(1 - p_low)."""
    c = train.groupBy("quality_lvl").agg(F.count("*").alias("n"))
    tot = c.agg(F.sum("n").alias("n_all"), F.sum(F.when(F.col("quality_lvl") == "low", F.col("n"))).alias("n_low"))
    p_low = F.coalesce(F.col("n_low"), F.lit(0)) / F.col("n_all")
    weight = (F.when(F.col("quality_lvl") == "low", F.try_divide(F.lit(1.0), p_low))
              .when(F.col("quality_lvl").isin("med", "high"), F.try_divide(F.lit(1.0), 1 - p_low)))
    return c.crossJoin(F.broadcast(tot)).select("quality_lvl", F.col("n").cast("bigint").alias("n"),
                                                weight.cast("double").alias("weight"))


def wine_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Case weights per grade over the training wines."""
    return class_weights(split_table(spark, folder).where("side = 'train'"))
