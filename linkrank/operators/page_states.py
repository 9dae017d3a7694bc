"""Redirects and page kinds: the graph of articles alone, and references that miss their page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.timestamps import parse_cutoff
from linkrank.operators.distances import follow_to_end
from linkrank.operators.rank import materialize


def with_state(pages: DataFrame, states: DataFrame, as_of: str) -> DataFrame:
    """Pages with the namespace and redirect_to that hold at the cutoff; an article by default."""
    known = states.where(F.col("since") <= parse_cutoff(as_of).literal)
    newest = known.groupBy("article_id").agg(F.max(F.struct("since", "namespace", "redirect_to")).alias("s"))
    return pages.join(newest, "article_id", "left").select(
        *pages.columns, F.coalesce("s.namespace", F.lit(0)).alias("namespace"), F.col("s.redirect_to").alias("redirect_to")
    )


def article_graph(pages: DataFrame) -> DataFrame:
    """(title, links) of the articles among ``pages``, as ``with_state`` gives them.

    Links to a redirect lead to the first title behind it that is no redirect,
    and nowhere if there is none.  Redirects and pages of other namespaces
    leave, with their links and all links to them.
    """
    pages = materialize(pages)
    redirect = F.col("redirect_to").isNotNull()
    ends = follow_to_end(pages.where(redirect).select("title", F.col("redirect_to").alias("anchor")))
    ends = ends.select(F.col("title").alias("dst"), F.when(~F.col("open"), F.col("anchor")).alias("anchor"), F.lit(True).alias("moved"))
    articles = pages.where(~redirect & (F.col("namespace") == 0))
    others = pages.where(~redirect & (F.col("namespace") != 0)).select(F.col("title").alias("dst"))
    links = articles.select("title", F.explode("links").alias("dst")).join(ends, "dst", "left")
    links = links.select("title", F.when(F.col("moved"), F.col("anchor")).otherwise(F.col("dst")).alias("dst"))
    links = links.where("dst is not null and dst != title").join(others, "dst", "left_anti")
    targets = links.groupBy("title").agg(F.array_sort(F.collect_set("dst")).alias("links"))
    return articles.select("title").join(targets, "title", "left").select("title", F.coalesce("links", F.array().cast("array<string>")).alias("links"))


def one_edit_keys(title: str, longer: str, shorter: str):
    """Keys that two titles share if one edit turns one into the other.

    With one character replaced, both are the same without the character at
    that place.  With one more character, the longer title without one is the
    shorter.  ``longer`` and ``shorter`` name these two roles.
    """
    places = F.sequence(F.lit(1), F.length(title))

    def without(i):
        return F.concat(F.substring(title, F.lit(1), i - 1), F.substring(title, i + 1, F.length(title)))

    def key(kind, place, text):
        return F.struct(kind.alias("kind"), place.cast("int").alias("place"), text.alias("text"))

    cut = F.transform(places, lambda i: F.array(key(F.lit("replaced"), i, without(i)), key(F.lit(longer), F.lit(0), without(i))))
    keys = F.concat(F.flatten(cut), F.array(key(F.lit(shorter), F.lit(0), F.col(title))))
    return F.inline(F.array_distinct(F.when(F.length(title) > 0, keys).otherwise(F.array(key(F.lit(shorter), F.lit(0), F.col(title))))))


def misspelt_links(pages: DataFrame) -> DataFrame:
    """(target, page_title, n_pages): titles without a page that one edit turns into a page's title.

    ``pages`` are as ``with_state`` gives them; ``n_pages`` counts the pages that
    link or redirect to the target.  Titles meet through shared keys, so they
    are never compared all with all.
    """
    pages = materialize(pages)
    redirect = F.when(F.col("redirect_to").isNotNull(), F.array("redirect_to")).otherwise(F.array().cast("array<string>"))
    named = pages.select(F.explode(F.array_union("links", redirect)).alias("target")).groupBy("target").agg(F.count("*").alias("n_pages"))
    missing = named.join(pages.select(F.col("title").alias("target")), "target", "left_anti")
    left = missing.select("target", "n_pages", one_edit_keys("target", "more", "less"))
    right = pages.select(F.col("title").alias("page_title")).select("page_title", one_edit_keys("page_title", "less", "more"))
    return left.join(right, ["kind", "place", "text"]).select("target", "page_title", "n_pages").distinct()
