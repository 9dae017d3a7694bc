"""Parts of the link graph in which every title can be reached from every other.

Each title learns the smallest title that leads to it and the smallest that it
leads to.  Titles of one part agree in both, so links between titles that
differ are cut, and the rest is done again.  If no link is cut, the smallest
title of a group leads to all others and they lead to it: the groups are the parts.

No side of a join is broadcast: what a search knows of its titles compresses so
well that Spark takes it for small, and every pass would send it through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.rank import drop_stage, write_stage


def smallest_ends(links: DataFrame) -> DataFrame:
    """(title, origin, goal): the smallest title that leads to each title, and the smallest it leads to.

    A title also takes over what its present origin and goal know, so long
    paths need few passes.  The frame comes from ``write_stage``.
    """
    titles = links.select(F.col("src").alias("title")).union(links.select("dst")).distinct()
    known = write_stage(titles.select("title", F.col("title").alias("origin"), F.col("title").alias("goal"), F.lit(True).alias("moved")))
    while not known.where("moved").isEmpty():
        ends = known.drop("moved")
        forward = links.join(ends.withColumnRenamed("title", "src").hint("shuffle_hash"), "src").groupBy(F.col("dst").alias("title")).agg(F.min("origin").alias("o1"))
        back = links.join(ends.withColumnRenamed("title", "dst").hint("shuffle_hash"), "dst").groupBy(F.col("src").alias("title")).agg(F.min("goal").alias("g1"))
        far_origin = ends.select(F.col("title").alias("origin"), F.col("origin").alias("o2")).hint("shuffle_hash")
        far_goal = ends.select(F.col("title").alias("goal"), F.col("goal").alias("g2")).hint("shuffle_hash")
        joined = ends.join(forward.hint("shuffle_hash"), "title", "left").join(back.hint("shuffle_hash"), "title", "left")
        joined = joined.join(far_origin, "origin").join(far_goal, "goal")
        origin, goal = F.least("origin", "o1", "o2"), F.least("goal", "g1", "g2")
        moved = (origin != F.col("origin")) | (goal != F.col("goal"))
        further = write_stage(joined.select("title", origin.alias("origin"), goal.alias("goal"), moved.alias("moved")))
        drop_stage(known)
        known = further
    return known


def led_on(links: DataFrame) -> DataFrame:
    """The links that some link leads to and some link leads on from; no others can be part of a way back."""
    linked = links.select(F.col("dst").alias("src")).distinct().hint("shuffle_hash")
    linking = links.select(F.col("src").alias("dst")).distinct().hint("shuffle_hash")
    return links.join(linked, "src", "left_semi").join(linking, "dst", "left_semi").select("src", "dst")


def round_trip_parts(links: DataFrame, titles: DataFrame) -> DataFrame:
    """(title, part, n_titles) of all ``titles``, given the links (src, dst); part is the smallest title in it."""
    every = write_stage(links.select("src", "dst"))
    links = write_stage(led_on(every))
    drop_stage(every)
    count = links.count()
    while True:
        ends = smallest_ends(links)
        at = F.struct("origin", "goal")
        a = ends.select(F.col("title").alias("src"), at.alias("a")).hint("shuffle_hash")
        b = ends.select(F.col("title").alias("dst"), at.alias("b")).hint("shuffle_hash")
        inside = links.join(a, "src").join(b, "dst")
        kept = write_stage(led_on(led_on(inside.where("a = b").select("src", "dst"))))
        left = kept.count()
        drop_stage(links)
        links = kept
        if left == count:
            break
        count = left
        drop_stage(ends)
    parts = write_stage(titles.select("title").join(ends.hint("shuffle_hash"), "title", "left").select("title", F.coalesce("origin", "title").alias("part")))
    drop_stage(ends)
    drop_stage(links)
    sizes = parts.groupBy("part").agg(F.count("*").alias("n_titles"))
    return parts.join(sizes.hint("shuffle_hash"), "part").select("title", "part", "n_titles")
