"""Topics of a wiki: groups of titles that are linked more with each other than chance would have it.

The measure is modularity: the share of links inside groups, less the share
expected if every title kept its number of links but chose partners by chance.
Titles start alone.  In each turn a title looks at the groups of its neighbours
and joins the one that raises modularity most; a coin keeps half of them in
place, so that two titles don't swap groups for ever.  When turns gain nothing
more, every group becomes one node and the same goes on with those, until
groups gain nothing either.  A turn or level that lowers modularity is taken back.

No side of a join is broadcast: stored groups compress so well that Spark takes
them for small, and every turn would send them through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.rank import drop_stage, write_stage
from linkrank.operators.round_trips import smallest_ends

# Turns and levels that gain less end the search.
LEAST_GAIN = 1e-4
MAX_TURNS = 30


def neighbours(links: DataFrame) -> DataFrame:
    """(node, other, weight): every pair of linked titles once in each direction."""
    return links.select(F.col("src").alias("node"), F.col("dst").alias("other")).union(links.select("dst", "src")).where(
        "node != other"
    ).distinct().withColumn("weight", F.lit(1.0))


def settled(nodes: DataFrame, edges: DataFrame, ends: float) -> tuple[DataFrame, float]:
    """(node, degree, inner, group) once turns gain nothing more, and the modularity.

    ``nodes`` are (node, degree, inner), inner being the weight of link ends
    within a node, and ``ends`` is the number of all link ends.
    """
    state, best, best_q, idle = write_stage(nodes.withColumn("group", F.col("node"))), None, -1.0, 0
    for turn in range(MAX_TURNS):
        totals = state.groupBy("group").agg(F.sum("degree").alias("total"))
        near = edges.join(state.select(F.col("node").alias("other"), "group").hint("shuffle_hash"), "other").select("node", "group", "weight")
        stay = state.select("node", "group", F.lit(0.0).alias("weight"))
        options = near.union(stay).groupBy("node", "group").agg(F.sum("weight").alias("weight")).join(totals.hint("shuffle_hash"), "group")
        options = options.join(state.select("node", "degree", F.col("group").alias("own")).hint("shuffle_hash"), "node")
        own = F.col("group") == F.col("own")
        gain = F.col("weight") - F.col("degree") * (F.col("total") - F.when(own, F.col("degree")).otherwise(0.0)) / ends
        choice = options.withColumn("gain", gain).groupBy("node").agg(
            F.max_by("group", F.struct("gain", "group")).alias("next"),
            F.max("gain").alias("most"),
            F.max(F.when(own, F.col("gain"))).alias("now"),
            F.max(F.when(own, F.col("weight"))).alias("inside"),
        )
        moves = (F.col("most") > F.col("now") + 1e-9) & (F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0)
        after = write_stage(state.join(choice.hint("shuffle_hash"), "node").withColumn("next", F.when(moves, F.col("next")).otherwise(F.col("group"))).drop("most", "now"))
        # The turn also shows how good the groups were that it started from.
        inside = after.agg(F.sum(F.col("inner") + F.col("inside"))).first()[0]
        chance = after.groupBy("group").agg(F.sum("degree").alias("total")).agg(F.sum((F.col("total") / ends) ** 2)).first()[0]
        q = inside / ends - chance
        idle = idle + 1 if q < best_q + LEAST_GAIN else 0
        if q > best_q:
            if best is not None:
                drop_stage(best)
            best, best_q = state, q
        else:
            drop_stage(state)
        if idle == 3:
            drop_stage(after)
            break
        state = write_stage(after.select("node", "degree", "inner", F.col("next").alias("group")))
        drop_stage(after)
    return best, best_q


def link_communities(links: DataFrame, titles: DataFrame) -> tuple[DataFrame, float]:
    """(title, community) of all titles, and the modularity; links are (src, dst).

    A community is named after its smallest title, and links within it join all
    its titles; a title without links is alone.
    """
    edges = first = write_stage(neighbours(links))
    ends = float(edges.count())
    place = write_stage(titles.select("title", F.col("title").alias("group")))
    if not ends:
        return place.select("title", F.col("group").alias("community")), 0.0
    nodes = edges.groupBy("node").agg(F.sum("weight").alias("degree")).withColumn("inner", F.lit(0.0))
    quality = -1.0
    while True:
        groups, q = settled(nodes, edges, ends)
        if q < quality + LEAST_GAIN:
            break
        quality = q
        named = groups.select(F.col("node").alias("group"), F.col("group").alias("next"))
        place = write_stage(place.join(named.hint("shuffle_hash"), "group", "left").select("title", F.coalesce("next", "group").alias("group")))
        of = groups.select("node", "group")
        joined = edges.join(of.hint("shuffle_hash"), "node").join(of.select(F.col("node").alias("other"), F.col("group").alias("other_group")).hint("shuffle_hash"), "other")
        between = write_stage(joined.groupBy("group", "other_group").agg(F.sum("weight").alias("weight")))
        within = between.where("group = other_group").select("group", F.col("weight").alias("within"))
        nodes = groups.groupBy("group").agg(F.sum("degree").alias("degree"), F.sum("inner").alias("inner")).join(within.hint("shuffle_hash"), "group", "left")
        nodes = write_stage(nodes.select(F.col("group").alias("node"), "degree", (F.col("inner") + F.coalesce("within", F.lit(0.0))).alias("inner")))
        edges = between.where("group != other_group").select(F.col("group").alias("node"), F.col("other_group").alias("other"), "weight")
    # Moves can leave a group in pieces; each piece is a group of its own, which only raises modularity.
    at = place.select(F.col("title").alias("node"), "group")
    inside = first.join(at.hint("shuffle_hash"), "node").join(at.select(F.col("node").alias("other"), F.col("group").alias("other_group")).hint("shuffle_hash"), "other").where("group = other_group")
    pieces = smallest_ends(write_stage(inside.select(F.col("node").alias("src"), F.col("other").alias("dst"))))
    communities = write_stage(place.join(pieces.hint("shuffle_hash"), "title", "left").select("title", F.coalesce("origin", "title").alias("community")))
    return communities, modularity(first, communities)


def modularity(edges: DataFrame, communities: DataFrame) -> float:
    """The share of links within communities, less the share expected by chance."""
    at = communities.select(F.col("title").alias("node"), "community")
    both = edges.join(at.hint("shuffle_hash"), "node").join(at.select(F.col("node").alias("other"), F.col("community").alias("other_community")).hint("shuffle_hash"), "other")
    sums = both.groupBy("community").agg(F.sum("weight").alias("total"), F.sum(F.when(F.col("community") == F.col("other_community"), F.col("weight")).otherwise(0.0)).alias("inside"))
    total, inside, squares = sums.agg(F.sum("total"), F.sum("inside"), F.sum(F.col("total") ** 2)).first()
    return inside / total - squares / total**2 if total else 0.0
