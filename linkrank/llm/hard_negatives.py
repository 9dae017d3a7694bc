"""Hard negatives: rows of another label that score almost as high as a positive.

For each anchor the scores of its positives are upper limits.  In descending
order they cut the scores into slots that do not overlap, so every negative
belongs to one slot, and each task keeps only the best few of each slot.  The
negatives below a positive are its slot and all lower ones: merged in
descending order, the slots answer all positives of an anchor at once.

Anchors go to the tasks in blocks of bounded size, and every block reads the
rows where they lie; no vector is copied or shuffled for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.tables import Stages
from linkrank.llm.vectors import blocks, stacked

# Numbers in a block of anchors, and scores that a task computes at a time.
BLOCK_VALUES = 2_000_000
CELLS = 2_000_000


class Best:
    """The k highest scores of each group so far; of equal ones, those with the smallest keys."""

    def __init__(self, groups: int, k: int):
        self.k = k
        self.group, self.score, self.key = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(groups, np.iinfo(np.int64).min)
        self.last = np.full(groups, np.iinfo(np.int64).max)

    def add(self, group: np.ndarray, score: np.ndarray, key: np.ndarray) -> None:
        new = (score > self.least[group]) | ((score == self.least[group]) & (key < self.last[group]))
        group, score, key = (np.concatenate([a, b[new]]) for a, b in ((self.group, group), (self.score, score), (self.key, key)))
        order = np.lexsort((key, -score, group))
        group, score, key = group[order], score[order], key[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        full = place == self.k - 1
        self.least[group[full]], self.last[group[full]] = score[full], key[full]
        self.group, self.score, self.key = (a[place < self.k] for a in (group, score, key))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; in floating point as long as that is exact."""
    largest = np.linalg.norm(a, axis=1).max(initial=0) * np.linalg.norm(b, axis=1).max(initial=0)
    return (a @ b.T).astype(np.int64) if largest < 2**52 else a.astype(np.int64) @ b.astype(np.int64).T


def in_steps(batches: Iterator[pd.DataFrame], anchors: int, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, labels and vectors of the rows, so many at a time that their scores fit the limit."""
    step = max(1, CELLS // max(1, anchors))
    for batch in batches:
        for start in range(0, len(batch), step):
            part = batch.iloc[start : start + step]
            yield part["key"].to_numpy(), part["label"].to_numpy(), stacked(part["vector"], size)


def labelled_vectors(rows: DataFrame, key: str, label: str, vector: str) -> DataFrame:
    """(key, label, vector as doubles), one row per key.

    Rows with a null key, label or vector, or with a null or non-finite
    component, are left out; of several rows with one key the smallest counts.
    """
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    kept = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(values) > 0) & finite)
    first = kept.groupBy(F.col(key).cast("long").alias("key")).agg(F.min(F.struct(F.col(label).cast("long").alias("label"), values.alias("vector"))).alias("row"))
    return first.select("key", "row.label", "row.vector")


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` has (key, label, vector) with whole numbers, one row per key, as
    ``labelled_vectors`` gives them; ``is_anchor`` is a condition on them.  An
    anchor's positives are the other rows of its label with the largest inner
    products.  Each gets the best ``negatives`` rows of other labels whose score
    is at most its own and at least ``percent`` hundredths of it.  Equal scores
    go to the smaller key; where fewer rows qualify, there are fewer.
    """
    stages = Stages(rows.sparkSession, "hard-negatives")
    rows = stages.write(rows, "rows")
    anchors = rows.where(is_anchor)
    count, size = anchors.count(), rows.agg(F.max(F.size("vector"))).first()[0] or 1
    parts = blocks(count * size, BLOCK_VALUES)
    block = F.pmod(F.xxhash64("key"), F.lit(parts))
    found = [mine_block(rows, anchors.where(block == i), size, positives, negatives, percent, stages, i) for i in range(parts)]
    return reduce(DataFrame.union, found)


def mine_block(rows: DataFrame, anchors: DataFrame, size: int, positives: int, negatives: int, percent: int, stages: Stages, number: int) -> DataFrame:
    """``hard_negatives`` for one block of anchors."""
    context = rows.sparkSession.sparkContext
    chosen = anchors.toPandas()  # at most about BLOCK_VALUES numbers
    ids, labels = chosen["key"].to_numpy(np.int64), chosen["label"].to_numpy(np.int64)
    sent = context.broadcast((ids, labels, stacked(chosen["vector"], size)))

    def same_label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, labels, vectors = sent.value
        best = Best(len(ids), positives)
        for keys, kinds, others in in_steps(batches, len(ids), size):
            for kind in np.intersect1d(kinds, labels):
                a, b = np.flatnonzero(labels == kind), np.flatnonzero(kinds == kind)
                scores = products(vectors[a], others[b])
                i, j = np.nonzero((scores >= best.least[a, None]) & (ids[a, None] != keys[None, b]))
                best.add(a[i], scores[i, j], keys[b[j]])
        yield pd.DataFrame({"anchor_id": ids[best.group], "positive_id": best.key, "positive_score": best.score})

    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = rows.mapInPandas(same_label, "anchor_id long, positive_id long, positive_score long")
    near = stages.write(near.withColumn("slot", F.row_number().over(order)).where(F.col("slot") <= positives), f"positives-{number}")

    # Scores of the positives in descending order; an anchor with fewer has empty slots at the end.
    lowest = np.iinfo(np.int64).min
    limits = np.full((len(ids), positives), lowest)
    known = near.toPandas()  # a few rows for each anchor of the block
    by_id = np.argsort(ids)
    limits[by_id[np.searchsorted(ids, known["anchor_id"], sorter=by_id)], known["slot"] - 1] = known["positive_score"]
    upper = context.broadcast(limits)

    def other_labels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (ids, labels, vectors), limits = sent.value, upper.value
        best = Best(limits.size, negatives)
        # Nothing is below zero: there the lower limit would be above the upper one.
        floor = np.where(limits >= 0, limits, np.iinfo(np.int64).max // 128).min(axis=1)
        for keys, kinds, others in in_steps(batches, len(ids), size):
            scores = products(vectors, others)
            wanted = (scores <= limits[:, :1]) & (100 * scores >= percent * floor[:, None]) & (labels[:, None] != kinds[None])
            i, j = np.nonzero(wanted)
            score = scores[i, j]
            slot = (limits[i] >= score[:, None]).sum(axis=1)
            best.add(i * positives + slot - 1, score, keys[j])
        anchor, slot = np.divmod(best.group, positives)
        yield pd.DataFrame({"anchor_id": ids[anchor], "slot": slot + 1, "negative_id": best.key, "negative_score": best.score})

    in_slot = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("negative_score"), "negative_id")
    slots = rows.mapInPandas(other_labels, "anchor_id long, slot int, negative_id long, negative_score long")
    slots = slots.withColumn("place", F.row_number().over(in_slot)).where(F.col("place") <= negatives)
    below = near.withColumnRenamed("slot", "first").join(slots, "anchor_id").where(
        (F.col("slot") >= F.col("first")) & (F.col("negative_score") * 100 >= F.col("positive_score") * percent)
    )
    ranked = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    below = below.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= negatives)
    return stages.write(below.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), f"found-{number}")
