"""First-mention link groups and degree-based seed scores.

A page joins the group of the page with the smallest article id that links
to it, if that page's id is smaller than its own; otherwise it founds a
group named after its own id.  A linked title without a page joins the
group of its smallest-id linker.  Parent pointers always go to a smaller
id, so they form a forest; each page's group is the root of its tree.
Roots are found by pointer jumping - every pass replaces a pointer by the
pointer's pointer - so a chain of depth d needs about log2(d) passes.  A page
whose pointer is a root is done and set aside; later passes join only the
rest.  This is not connected components: links from a larger id to a smaller
one never merge groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import link_tokens
from linkrank.operators.rank import drop_stage, materialize, write_stage

BASE = 0.15
DAMPING = 0.85

# Pages that more than one in so many point to are joined by broadcast.
FREQUENT = 1000


def degree_seed(latest: DataFrame) -> DataFrame:
    """Raw link count of each latest revision (repeats and self-links kept) and its seed."""
    n = F.size(link_tokens("main")).cast("int")
    return latest.select(
        "article_id",
        "title",
        n.alias("n_links"),
        (F.lit(BASE) + F.lit(DAMPING) * n).alias("seed"),
    )


def _roots(pointers: DataFrame, keys: list[str], max_passes: int) -> tuple[DataFrame, list[DataFrame]]:
    """(keys, id, ptr) with every pointer leading to the root of its tree, and the staged tables behind it.

    Pages that very many others point to are few - at most ``FREQUENT`` of
    them can have more than a share of 1 / ``FREQUENT`` each - so they are sent to
    all tasks, and the pages of a large group don't meet in one.
    """
    done, stages, rest = [], [], pointers
    for _ in range(max_passes):
        # Only pages that still moved have to follow their pointer once more.
        counts = rest.groupBy(*keys, "ptr").agg(F.count(F.lit(1)).alias("n"))
        total = rest.count()
        frequent = counts.where(F.col("n") * FREQUENT > total).select(*keys, "ptr")
        known = pointers if not done else reduce(DataFrame.unionByName, [*done, rest.select(*keys, "id", "ptr")])
        hop = known.select(*keys, F.col("id").alias("ptr"), F.col("ptr").alias("next"))
        frequent_hop = hop.join(F.broadcast(frequent), [*keys, "ptr"]).withColumn("often", F.lit(True))
        far = rest.join(F.broadcast(frequent_hop), [*keys, "ptr"], "left")
        near = far.where(F.col("often").isNull()).drop("next", "often").join(hop, [*keys, "ptr"], "left")
        both = far.where("often").drop("often").unionByName(near)
        jumped = write_stage(
            both.select(*keys, "id", F.coalesce("next", "ptr").alias("ptr"), F.coalesce(F.col("next") != F.col("ptr"), F.lit(False)).alias("moved"))
        )
        stages.append(jumped)
        done.append(jumped.where(~F.col("moved")).select(*keys, "id", "ptr"))
        rest = jumped.where("moved").select(*keys, "id", "ptr")
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, done), stages
    raise RuntimeError("link groups did not settle; the parent chain is longer than expected")


def link_groups(pages: DataFrame, max_passes: int = 64, keys: Sequence[str] = ()) -> DataFrame:
    """Group of every title of a snapshot: (keys, title, group_id, is_page).

    ``pages`` has title, article_id and links (and the key columns, e.g.
    cutoff, when several snapshots are grouped at once).  Stops as soon as
    a pass changes no pointer; ``max_passes`` bounds chains of up to 2**64
    pages.
    """
    keys = list(keys)
    mentions = pages.select(*keys, F.col("article_id").alias("by"), F.explode("links").alias("title"))
    first = mentions.groupBy(*keys, "title").agg(F.min("by").alias("first_by"))
    nodes = pages.select(*keys, "title", "article_id").join(first, [*keys, "title"], "full_outer")
    page_ptr = nodes.where(F.col("article_id").isNotNull()).select(
        *keys,
        F.col("article_id").alias("id"),
        F.when(F.col("first_by") < F.col("article_id"), F.col("first_by"))
        .otherwise(F.col("article_id"))
        .alias("ptr"),
    )
    pointers = write_stage(page_ptr)
    roots, stages = _roots(pointers, keys, max_passes)
    anchored = nodes.select(
        *keys,
        "title",
        F.col("article_id").isNotNull().alias("is_page"),
        F.when(F.col("article_id").isNotNull(), F.col("article_id")).otherwise(F.col("first_by")).alias("anchor"),
    )
    roots = roots.select(*keys, F.col("id").alias("anchor"), F.col("ptr").alias("group_id"))
    # A page's anchor is itself; a non-page's anchor is its first linker.
    groups = materialize(anchored.join(roots, [*keys, "anchor"]).select(*keys, "title", "group_id", "is_page"))
    for stage in (pointers, *stages):
        drop_stage(stage)
    return groups


def pages_by_group(pages: DataFrame, groups: DataFrame, seeds: DataFrame) -> DataFrame:
    """Each page with its group, cleaned links and its article's raw seed."""
    g = groups.where(F.col("is_page")).select("title", "group_id")
    s = seeds.select("article_id", "n_links", "seed")
    return pages.join(g, "title").join(s, "article_id").select(
        "group_id", "article_id", "title", "links", "n_links", "seed"
    )


def group_summary(groups: DataFrame, grouped_pages: DataFrame) -> DataFrame:
    """One row per group: page count, title count and members sorted by title.

    The members array is one row per group by definition; grouped_pages is
    the flat form of the same data for groups too large to hold in one row.
    """
    titles = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_titles"))
    members = grouped_pages.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.array_sort(F.collect_list(F.struct("title", "seed", "n_links"))).alias("members"),
    )
    empty = F.array().cast("array<struct<title:string,seed:double,n_links:int>>")
    return titles.join(members, "group_id", "left").select(
        "group_id",
        F.coalesce("n_pages", F.lit(0)).cast("long").alias("n_pages"),
        "n_titles",
        F.coalesce("members", empty).alias("members"),
    )


def group_rank_totals(groups: DataFrame, ranks: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rank sum and top title of every group (ties to the smallest title)."""
    keys = list(keys)
    joined = groups.join(ranks.select(*keys, "title", "rank"), [*keys, "title"])
    return joined.groupBy(*keys, "group_id").agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.sum("rank").alias("rank_sum"),
        F.min_by("title", F.struct((-F.col("rank")).alias("neg"), F.col("title"))).alias("top_title"),
    )
