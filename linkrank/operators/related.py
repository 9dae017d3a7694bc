"""Pages that are linked together: the most similar sets of linking pages.

Two pages are similar if many pages link to both.  A page with few links gives
all pairs of them.  A page with very many links, such as an index, would give far
too many, so these are treated together: pages that the same long lists name,
and that have equally many inlinks, form a class, and all members of a class are
equally similar to any page through those lists alone.  So classes are compared
instead of pages, and of each class the first few titles are enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.rank import write_stage

# Pages with more links than this are compared through classes.
MANY_LINKS = 300


def first(df: DataFrame, key: str, order: list, k: int) -> DataFrame:
    """The first k rows of each key; every task keeps no more than those before the shuffle."""
    place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("position", place).where(F.col("position") <= k)


def related_pages(pages: DataFrame, k: int = 10, many_links: int = MANY_LINKS) -> DataFrame:
    """(title, position, related, n_common, similarity): the k pages most often linked together with each page.

    Similarity is the number of pages that link to both, divided by the number
    that link to either; ties go to the smaller title.  The result is exact and
    doesn't depend on ``many_links``.
    """
    named = pages.select(F.col("title").alias("src"), F.explode("links").alias("title")).join(pages.select("title"), "title", "left_semi")
    links = write_stage(named.join(named.groupBy("src").agg(F.count("*").alias("n_links")), "src"))
    short, long = links.where(F.col("n_links") <= many_links), links.where(F.col("n_links") > many_links)
    lists = F.array_sort(F.collect_list(F.when(F.col("n_links") > many_links, F.col("src"))))
    sets = write_stage(links.groupBy("title").agg(F.count("*").alias("size"), lists.alias("lists")))

    def similarity(common, size, other):
        return common / (size + other - common)

    pairs = short.select("src", "title").join(short.select("src", F.col("title").alias("related")), "src")
    pairs = pairs.where("title != related").groupBy("title", "related").agg(F.count("*").alias("n"))
    others = sets.select(F.col("title").alias("related"), F.col("size").alias("other_size"), F.col("lists").alias("other_lists"))
    common = F.col("n") + F.size(F.array_intersect("lists", "other_lists"))
    exact = pairs.join(sets, "title").join(others, "related").select(
        "title", "related", common.alias("n_common"), similarity(common, F.col("size"), F.col("other_size")).alias("similarity")
    )
    if long.isEmpty():
        return best(exact, k)

    listed = sets.where(F.size("lists") > 0)
    classes = write_stage(listed.groupBy("lists", "size").agg(F.min("title").alias("class")))
    members = write_stage(listed.join(classes, ["lists", "size"]).select("class", "title"))
    seats = classes.select("class", "size", F.explode("lists").alias("src"))
    across = seats.join(seats.select("src", F.col("class").alias("other"), F.col("size").alias("other_size")), "src")
    across = across.groupBy("class", "size", "other", "other_size").agg(F.count("*").alias("n_common"))
    across = across.select("class", "other", "n_common", similarity(F.col("n_common"), F.col("size"), F.col("other_size")).alias("similarity"))
    # One more than k, since a page is among the titles of its own class.
    across = first(across, "class", [F.desc("similarity"), "other"], k + 1).drop("position")
    titles = first(members, "class", ["title"], k + 1).select(F.col("class").alias("other"), F.col("title").alias("related"))
    nearest = first(across.join(titles, "other"), "class", [F.desc("similarity"), "related"], k + 1)
    through = members.join(nearest, "class").where("title != related").select("title", "related", "n_common", "similarity")
    # A pair that short lists name too is there twice; the larger figure is the whole one.
    whole = exact.union(through).groupBy("title", "related").agg(F.max(F.struct("similarity", "n_common")).alias("w"))
    return best(whole.select("title", "related", "w.n_common", "w.similarity"), k)


def best(pairs: DataFrame, k: int) -> DataFrame:
    return first(pairs, "title", [F.desc("similarity"), "related"], k).select("title", "position", "related", "n_common", "similarity")
