"""Connected groups of a link table, by spreading the smallest node number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tables import Stages


def connected_groups(links: DataFrame, stages: Stages, step: str) -> DataFrame:
    """(node, group) for every node of ``links`` (node, other); group is its smallest node.

    Each pass gives a node the smallest label among itself and its
    neighbours, then follows that label to its own label, so the number of
    passes grows with the logarithm of the longest chain.  Labels are
    aggregated before the shuffle, so a node with very many links is one
    row per task.
    """
    both = stages.write(
        links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct(), f"{step}-links"
    )
    labels = stages.write(both.groupBy("node").agg(F.least("node", F.min("other")).alias("group")), f"{step}-0")
    turn = 0
    while True:
        turn += 1
        near = both.join(labels.select(F.col("node").alias("other"), "group"), "other").select("node", "group", F.lit(None).cast("long").alias("old"))
        lowest = near.union(labels.select("node", "group", F.col("group").alias("old"))).groupBy("node")
        follow = labels.select(F.col("node").alias("group"), F.col("group").alias("next"))
        moved = stages.write(
            lowest.agg(F.min("group").alias("group"), F.max("old").alias("old"))
            .join(follow, "group")
            .select("node", F.least("group", "next").alias("group"), "old"),
            f"{step}-{turn}",
        )
        stages.drop(f"{step}-{turn - 1}")
        labels = moved.select("node", "group")
        if moved.where("group != old").isEmpty():
            stages.drop(f"{step}-links")
            return labels
