"""What the corpus operators share: reading, storing between steps, running sums."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almacen.sources.workspace import new_run_folder


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows of `df`, written once to the shared run folder and read from there.

    Later steps neither repeat the work behind `df` nor lose it with an executor.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_hash() -> Column:
    """With an id, tells rows of `text` apart also where ids are repeated or null."""
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def in_slices(batches: Iterable[pd.DataFrame], rows: int = 512) -> Iterator[pd.DataFrame]:
    """The same rows in smaller frames, so that what is derived from long texts is not held for thousands of them."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start : start + rows]


def running_totals(rows: DataFrame, group: str, keys: list[str], value: str, out: str, first: Column | None = None) -> DataFrame:
    """Adds `out`: the sum of `value` over the rows before this one in its group.

    Rows of a group are ordered by a hash of `keys`, then by `keys`; rows for
    which `first` holds come ahead of the others and must be few per group.
    Each group is cut by the hash into about the square root of the row count,
    so a group with a large share of all rows is summed by many tasks.  Groups
    may be null.  `rows` is read three times: pass a stored table.
    """
    parts = max(1, math.isqrt(rows.count()))
    h = F.xxhash64(*keys)
    part = F.pmod(h, F.lit(parts))
    if first is not None:
        part = F.when(first, F.lit(-1)).otherwise(part)
    cut = rows.withColumns({"_hash": h, "_part": part})
    before = Window.partitionBy("_group").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_p"))
        .agg(F.sum(value).alias("_sum"))
        .select("_group", "_p", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(group, "_part").orderBy("_hash", *keys).rowsBetween(Window.unboundedPreceding, -1)
    summed = cut.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    joined = summed.join(starts, (F.col(group).eqNullSafe(F.col("_group"))) & (F.col("_part") == F.col("_p")))
    return joined.select(*rows.columns, (F.col("_start") + F.col("_within")).alias(out))


def exact_integers(*groups: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Rounds down vectors of one length, as matrices of a type in which inner products between them are exact.

    Beyond 64 bits that type is Python's own integer, which is slow but never overflows.
    """
    found = [np.floor(np.stack(list(vectors)).astype(np.float64)) for vectors in groups]
    greatest = [float(np.abs(v).max(initial=0)) for v in found]
    if max(greatest) ** 2 * found[0].shape[1] < 2**62:
        return [v.astype(np.int64) for v in found]
    return [np.array([[int(x) for x in row] for row in v.tolist()], object).reshape(v.shape) for v in found]


def within_64_bits(number: int) -> int:
    return max(-(2**63), min(2**63 - 1, number))
