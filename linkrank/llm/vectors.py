"""Vector tables: cleaning, and pairing every query with every slice of the candidates."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(key, vector as doubles), one row per key.

    Null, empty and non-finite vectors and null keys are left out; of several
    vectors with one key the smallest counts.
    """
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    kept = rows.where(F.col(key).isNotNull() & (F.size(values) > 0) & finite)
    return kept.select(F.col(key).cast("long").alias("key"), values.alias("vector")).groupBy("key").agg(F.min("vector").alias("vector"))


def stacked(vectors: pd.Series, size: int) -> np.ndarray:
    """The vectors as one matrix; shorter ones end in zeros."""
    out = np.zeros((len(vectors), size))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def blocks(count: int, rows: int) -> int:
    return max(1, -(-count // rows))


def each_with_all(left: DataFrame, slices: int, name: str) -> DataFrame:
    """Every row once for each slice number, in column ``name``."""
    return left.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))


def spread(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
