"""Seeded pseudo-random numbers derived from row content.

A draw that depends only on the seed and the row's own columns is the same on every
recomputation (retries, lost executors, reruns) and needs no coordination between tasks.
The key is the first 60 bits of the MD5 of ``seed|salt|col1|col2|...`` with every column
written in a canonical text form (integers and doubles as text, timestamps as epoch
microseconds, null as an empty field). Any SQL engine with ``md5`` can recompute it,
which makes every draw auditable outside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_BITS = 60


def canonical_text(df: DataFrame, name: str) -> Column:
    """The column written as text the same way in every engine (null -> '')."""
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = F.unix_micros(col.cast("timestamp")).cast("string")
    elif isinstance(dtype, T.DateType):
        text = F.unix_date(col).cast("string")
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def hash_digits(df: DataFrame, seed: int, salt: str, cols: list[str]) -> Column:
    """The key of :func:`hash_key` as hexadecimal digits, which sort like the number and cost less."""
    text = F.concat_ws("|", F.lit(str(int(seed))), F.lit(salt), *[canonical_text(df, c) for c in cols])
    return F.substring(F.md5(text), 1, KEY_BITS // 4)


def hash_key(df: DataFrame, seed: int, salt: str, cols: list[str]) -> Column:
    """A 60-bit non-negative ordering key from the seed, a salt and the named columns."""
    return F.conv(hash_digits(df, seed, salt, cols), 16, 10).cast("bigint")


def uniform(df: DataFrame, seed: int, salt: str, cols: list[str]) -> Column:
    """A number in [0, 1) from :func:`hash_key`."""
    return hash_key(df, seed, salt, cols).cast("double") / F.lit(float(1 << KEY_BITS))
