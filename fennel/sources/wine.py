"""Wine lab measurements: two tables (one per colour) unified with a colour tag and grade."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEASURES = ["fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
            "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol"]
NUMERIC = MEASURES + ["quality"]
LEVELS = ["low", "med", "high"]

WINE_SCHEMA = T.StructType([T.StructField(c, T.DoubleType()) for c in MEASURES]
                           + [T.StructField("quality", T.IntegerType())])

# Quality score -> grade: 3-4 low, 5-6 med, 7-9 high; other scores keep their own level.
GRADE_OF_SCORE = {3: "low", 4: "low", 5: "med", 6: "med", 7: "high", 8: "high", 9: "high"}


def grade(quality: Column) -> Column:
    """Three-level grade of a quality score; unmapped scores become their own level."""
    expr = quality.cast("string")
    for score, level in sorted(GRADE_OF_SCORE.items(), reverse=True):
        expr = F.when(quality == F.lit(score), F.lit(level)).otherwise(expr)
    return expr


def read_samples(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(WINE_SCHEMA).parquet(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Wines from ';'-separated text files, each with a header line.

    ``path`` is a file, a folder or a pattern. Columns are found by their header names
    ("fixed acidity" is ``fixed_acidity``, in either case), whatever their order in a file, and
    other columns are left out; a column that a file lacks is null there. Empty fields are null.
    """
    # The header is the line that names the score. Files with the same header are read together.
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"))
    headers = (lines.where(F.lower("value").contains("quality")).groupBy("value")
               .agg(F.collect_set("file").alias("files")).collect())
    out = spark.createDataFrame([], WINE_SCHEMA)
    for header in headers:
        names = [re.sub(r"[\W_]+", "_", h.strip().strip('"').lower()) for h in header["value"].split(";")]
        fields = T.StructType([T.StructField(f"{i}_{n}", T.StringType()) for i, n in enumerate(names)])
        read = spark.read.csv([unquote(f) for f in header["files"]], sep=";", header=True, schema=fields)
        out = out.unionByName(read.select(*[
            (F.col(f"`{names.index(f.name)}_{f.name}`") if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in WINE_SCHEMA]))
    return out


def unify(tables: dict[str, DataFrame]) -> DataFrame:
    """Tag each table with its colour, union by column name and add the grade."""
    out = None
    for colour, df in tables.items():
        tagged = df.select(*NUMERIC).withColumn("colour", F.lit(colour))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out.withColumn("quality_lvl", grade(F.col("quality")))
