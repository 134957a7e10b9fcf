"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from fennel import store


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Cuts the lineage: later stages, and tasks retried after a lost executor, start from
    the files instead of repeating the work before them.
    """
    spark = df.sparkSession
    path = f"{store.run_folder(spark)}/{name}-{store.new_id()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def key_runs(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Cut a stream sorted by ``key`` so that no key is spread over two frames.

    One frame may hold many whole keys; the rows of the last key wait for the next batch.
    """
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = batch[key].iloc[-1]
        cut = int(batch[key].searchsorted(last, side="left"))
        if cut == 0 and (not held or held[-1][key].iloc[-1] == last):
            held.append(batch)
            continue
        ready = pd.concat([*held, batch.iloc[:cut]], ignore_index=True) if held else batch.iloc[:cut]
        if len(ready):
            yield ready
        held = [batch.iloc[cut:]]
    if held:
        yield pd.concat(held, ignore_index=True)
