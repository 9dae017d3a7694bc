"""How many clicks titles are away from a start page.

The search goes outwards level by level and joins the links only with the
titles that the last level found or brought nearer.  A chain of titles that
have one link in and one link out would cost a level for each of them, so
chains are shortened first: pointer jumping gives each such title the place
where its chain begins and its distance from there, in about log2(length)
passes, and the search steps over the chain with one long link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.rank import drop_stage, pin, write_stage
from linkrank.operators.snapshot import vertices
from linkrank.session import partitions


def follow_to_end(pointers: DataFrame) -> DataFrame:
    """(title, anchor, steps, open): where each chain of pointers (title, anchor) ends, and after how many.

    Every pass replaces a pointer by its pointer's pointer, so a chain of n
    takes about log2(n) passes.  ``open`` marks titles whose chain runs into a
    ring and never ends.  The frame comes from ``write_stage``.
    """
    places, still_open = write_stage(pointers.select("title", "anchor", F.lit(1).alias("steps"))), -1
    while True:
        hop = places.select(F.col("title").alias("anchor"), F.col("anchor").alias("next"), F.col("steps").alias("more"))
        jumped = write_stage(
            places.join(hop, "anchor", "left").select(
                "title",
                F.coalesce("next", "anchor").alias("anchor"),
                # Rings would count on without end; their steps mean nothing.
                F.least(F.col("steps") + F.coalesce("more", F.lit(0)), F.lit(2**30)).alias("steps"),
                F.col("next").isNotNull().alias("open"),
            )
        )
        drop_stage(places)
        places, left = jumped, jumped.where("open").count()
        # Every pass settles some titles of any chain that is left, so what stays open are rings.
        if left in (0, still_open):
            return places
        still_open = left


def chain_places(links: DataFrame, start: str) -> DataFrame:
    """``follow_to_end`` for titles with one link in and one link out, the start page excepted.

    The anchor is the title before the chain.  Nothing else links to rings.
    """
    before = links.groupBy(F.col("dst").alias("title")).agg(F.count("*").alias("n_in"), F.min("src").alias("anchor"))
    after = links.groupBy(F.col("src").alias("title")).agg(F.count("*").alias("n_out"))
    return follow_to_end(before.join(after, "title").where((F.col("n_in") == 1) & (F.col("n_out") == 1) & (F.col("title") != start)))


def click_distances(pages: DataFrame, start: str) -> DataFrame:
    """(title, clicks) for every page (title, links) and link target; null where no path leads."""
    links = write_stage(pages.select(F.col("title").alias("src"), F.explode("links").alias("dst")))
    places = chain_places(links, start)
    inside = places.select(F.col("title").alias("dst"))
    over = places.select(F.col("title").alias("src"), "anchor", "steps")
    hops = links.join(inside, "dst", "left_anti").join(over, "src", "left")
    hops = hops.select(F.coalesce("anchor", "src").alias("src"), "dst", (F.coalesce("steps", F.lit(0)) + 1).alias("steps"))
    hops = pin(hops, partitions(pages.sparkSession), ["src"])
    reached = write_stage(pages.sparkSession.createDataFrame([(start, 0, True)], "title string, clicks int, new boolean"))
    while not reached.where("new").isEmpty():
        edge = reached.where("new").select(F.col("title").alias("src"), "clicks").hint("shuffle_hash")
        found = hops.join(edge, "src").groupBy(F.col("dst").alias("title")).agg(F.min(F.col("clicks") + F.col("steps")).alias("found"))
        nearer = F.coalesce(F.col("found") < F.col("clicks"), F.col("clicks").isNull())
        further = write_stage(
            reached.drop("new").join(found, "title", "full_outer").select("title", F.least("clicks", "found").alias("clicks"), nearer.alias("new"))
        )
        drop_stage(reached)
        reached = further
    known = reached.select("title", "clicks")
    along = places.join(known.withColumnRenamed("title", "anchor"), "anchor").where(~F.col("open"))
    known = known.union(along.select("title", F.col("clicks") + F.col("steps")))
    out = write_stage(vertices(pages).join(known, "title", "left"))
    hops.unpersist()
    for stage in (links, places, reached):
        drop_stage(stage)
    return out
