"""Exact search for the largest inner products, without computing most of them.

Candidates are sorted by length, longest first, and cut into slices.  For
each query a slice is read in that order: once the query's length times the
next candidate's length is below the k-th best product so far, nothing after
it can win.  Before that, both vectors are rotated so that the first few
coordinates carry most of the data's energy; the product of those plus the
product of the remaining lengths is an upper bound (Cauchy-Schwarz), and
only candidates whose bound reaches the k-th best are computed exactly, in
whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.tables import Stages
from linkrank.llm.vectors import blocks, each_with_all, stacked

SLICE = 50_000
QUERIES = 5_000
STEP = 1_024


def rotation(vectors: DataFrame, size: int) -> np.ndarray:
    """Principal directions of all vectors, strongest first, from the sum of their outer products."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            x = stacked(batch["vector"], size)
            total += x.T @ x
        yield pd.DataFrame({"cell": np.arange(size * size), "value": total.ravel()})

    cells = vectors.select("vector").mapInPandas(products, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros(size * size)
    for row in cells.collect():  # size x size numbers
        total[row["cell"]] = row["value"]
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1]


def best_products(q: np.ndarray, q_ids: np.ndarray, c: np.ndarray, c_ids: np.ndarray, turn: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(scores, ids) of the k largest products of each query; the lowest integer and -1 where there are fewer.

    Sums are exact in floating point while they stay below 2**53, else in
    64-bit integers.
    """
    order = np.lexsort((c_ids, -np.linalg.norm(c, axis=1)))
    c, c_ids = c[order], c_ids[order]
    lengths, q_lengths = np.linalg.norm(c, axis=1), np.linalg.norm(q, axis=1)
    exact = float if lengths.max(initial=0) * q_lengths.max(initial=0) < 2**52 else np.int64
    head = max(1, q.shape[1] // 2)
    qr, cr = q @ turn, c @ turn
    q_rest, c_rest = np.linalg.norm(qr[:, head:], axis=1), np.linalg.norm(cr[:, head:], axis=1)
    lowest = np.iinfo(np.int64).min
    scores, ids = np.full((len(q), k), lowest), np.full((len(q), k), -1)
    for start in range(0, len(c), STEP):
        part = slice(start, start + STEP)
        slack = 1e-9 * q_lengths * lengths[start] + 1e-6
        floor = np.where(ids[:, -1] >= 0, scores[:, -1].astype(float), -np.inf) - slack
        live = np.flatnonzero(q_lengths * lengths[start] >= floor)
        if not len(live):
            break
        bound = qr[live, :head] @ cr[part, :head].T + np.outer(q_rest[live], c_rest[part])
        keep = (bound >= floor[live, None]) & (q_ids[live, None] != c_ids[None, part])
        for i in np.flatnonzero(keep.any(axis=1)):
            row, near = live[i], start + np.flatnonzero(keep[i])
            found = (c[near].astype(exact) @ q[row].astype(exact)).astype(np.int64)
            known = ids[row] >= 0
            value, key = np.concatenate([scores[row][known], found]), np.concatenate([ids[row][known], c_ids[near]])
            top = np.lexsort((key, -value))[:k]
            scores[row, : len(top)], ids[row, : len(top)] = value[top], key[top]
    return scores, ids


def top_products(vectors: DataFrame, is_query, k: int = 10) -> DataFrame:
    """(query_id, rank, key, score): the k largest inner products of every query with the other vectors.

    ``vectors`` has (key, vector) with whole numbers, one row per key, as
    ``clean_vectors`` gives them; ``is_query`` is a condition on the key.
    Equal scores go to the smaller key; with fewer than k others, all of
    them are returned.
    """
    stages = Stages(vectors.sparkSession, "top-products")
    rows = stages.write(vectors, "vectors")
    count, size = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    turn = rotation(rows, size or 1)
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    slices = blocks(count, SLICE)
    # The key splits runs of equal length.
    ordered = rows.repartitionByRange(slices, length.desc(), F.xxhash64("key")).withColumn("slice", F.spark_partition_id())
    candidates = stages.write(ordered, "slices")
    queries = rows.where(is_query)
    groups = blocks(queries.count(), QUERIES)
    queries = queries.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(groups)).cast("int"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        q_ids = left["key"].to_numpy()
        found, ids = best_products(stacked(left["vector"], size), q_ids, stacked(right["vector"], size), right["key"].to_numpy(), turn, k)
        out = pd.DataFrame({"query_id": np.repeat(q_ids, k), "key": ids.ravel(), "score": found.ravel()})
        return out[out["key"] >= 0] if len(right) else out[:0]

    left = each_with_all(queries, candidates.select(F.max("slice")).first()[0] + 1 if count else 1, "slice").groupBy("slice", "block")
    right = each_with_all(candidates, groups, "block").groupBy("slice", "block")
    found = left.cogroup(right).applyInPandas(search, "query_id long, key long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "key", "score")
