"""The link graph as it stood at a cutoff, and what can be said about it.

A snapshot has one row per page title with its cleaned link set.  Several
snapshots (one per cutoff) can live in one DataFrame, told apart by key
columns such as ``cutoff``; every operator here takes those keys, so a
multi-date question is answered by one set of shuffles rather than one job
per date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.text import clean_links, fold_case, link_tokens
from linkrank.functions.timestamps import parse_cutoff
from linkrank.operators.revisions import (
    latest_at_cutoffs,
    latest_revision,
    valid_revisions,
)


def snapshot_detail(latest: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pages from latest revisions: one per title, newest (ts, rev_id) claim wins.

    Returns keys, title, article_id, rev_id, ts, raw (raw link tokens of the
    kept revision) and links (cleaned, sorted).
    """
    best = F.max(F.struct("ts", "rev_id", "article_id", "main")).alias("w")
    won = latest.groupBy(*keys, "title").agg(best)
    raw = link_tokens("w.main")
    return won.select(
        *keys,
        "title",
        F.col("w.article_id").alias("article_id"),
        F.col("w.rev_id").alias("rev_id"),
        F.col("w.ts").alias("ts"),
        raw.alias("raw"),
        clean_links(raw, F.col("title")).alias("links"),
    )


def link_snapshot(revisions: DataFrame, as_of: str) -> DataFrame:
    """Pages at the cutoff: (title, article_id, links)."""
    cut = parse_cutoff(as_of)
    latest = latest_revision(valid_revisions(revisions, cut))
    return snapshot_detail(latest).select("title", "article_id", "links")


def link_snapshots(revisions: DataFrame, cutoffs: Sequence[str]) -> DataFrame:
    """Pages at several cutoffs at once: (cutoff, title, article_id, links)."""
    if len(cutoffs) == 1:
        cut = parse_cutoff(cutoffs[0])
        return link_snapshot(revisions, cutoffs[0]).select(
            cut.literal.alias("cutoff"), "title", "article_id", "links"
        )
    latest = latest_at_cutoffs(revisions, cutoffs)
    return snapshot_detail(latest, ["cutoff"]).select("cutoff", "title", "article_id", "links")


def snapshot_edges(pages: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per link: (keys, src, dst, out_degree)."""
    return pages.select(
        *keys,
        F.col("title").alias("src"),
        F.explode("links").alias("dst"),
        F.size("links").alias("out_degree"),
    )


def snapshot_vertices(pages: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Every title that is a page or a link target, with its degrees.

    Columns: keys, title, is_page, article_id (NULL for a non-page),
    out_degree (NULL for a non-page), in_degree (0 when nobody links to it).
    Inlinks are counted with a partial aggregate before the shuffle, so a
    heavily linked hub adds one row per map task.
    """
    targets = pages.select(*keys, F.explode("links").alias("title"))
    inlinks = targets.groupBy(*keys, "title").agg(F.count(F.lit(1)).alias("in_degree"))
    page_rows = pages.select(*keys, "title", "article_id", F.size("links").alias("out_degree"))
    joined = page_rows.join(inlinks, [*keys, "title"], "full_outer")
    return joined.select(
        *keys,
        "title",
        F.col("out_degree").isNotNull().alias("is_page"),
        "article_id",
        "out_degree",
        F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
    )


def red_links(vertices: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Linked titles without a page and how many pages link to each."""
    return vertices.where(~F.col("is_page")).select(*keys, "title", F.col("in_degree").alias("n_inlinks"))


def orphan_pages(vertices: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pages no other page links to."""
    return vertices.where(F.col("is_page") & (F.col("in_degree") == 0)).select(
        *keys, "title", "article_id", "out_degree"
    )


def top_by(df: DataFrame, k: int, order: Sequence, keep: Sequence[str]) -> DataFrame:
    """The first k rows in the given order, numbered from 1 as ``position``.

    ``limit`` after ``orderBy`` runs as a per-task top-k followed by a merge
    of at most k rows per task, so no task sorts the whole input.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("position"), *keep)


def most_linked_titles(vertices: DataFrame, k: int) -> DataFrame:
    """The k vertices with most inlinks, ties by title."""
    return top_by(
        vertices,
        k,
        [F.col("in_degree").desc(), F.col("title").asc()],
        ["title", "in_degree", F.col("is_page").alias("has_page")],
    )


def case_only_link_misses(vertices: DataFrame) -> DataFrame:
    """Red links that equal a page title once both are lower-cased."""
    red = vertices.where(~F.col("is_page")).select(
        F.col("title").alias("target"), fold_case("title").alias("folded"), F.col("in_degree").alias("n_inlinks")
    )
    pages = vertices.where(F.col("is_page")).select(
        F.col("title").alias("page_title"), fold_case("title").alias("folded")
    )
    return red.join(pages, "folded").select("target", "page_title", "n_inlinks")


def snapshot_profile(detail: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Size and cleaning profile of snapshots, one row per key value.

    ``detail`` comes from snapshot_detail.  Columns: keys, n_pages,
    n_dangling, n_edges, n_vertices, n_red, n_self (pages whose kept link
    line names the page itself) and n_repeats (pages whose kept link line
    repeats a link).
    """
    if not keys:
        raise ValueError("snapshot_profile needs a key column such as cutoff")
    page_stats = detail.select(
        *keys,
        F.size("links").alias("deg"),
        F.array_contains("raw", F.col("title")).alias("self"),
        (F.size("raw") > F.size(F.array_distinct("raw"))).alias("rep"),
    ).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.sum((F.col("deg") == 0).cast("long")).alias("n_dangling"),
        F.sum("deg").cast("long").alias("n_edges"),
        F.sum(F.col("self").cast("long")).alias("n_self"),
        F.sum(F.col("rep").cast("long")).alias("n_repeats"),
    )
    vertices = snapshot_vertices(detail.select(*keys, "title", "article_id", "links"), keys)
    vertex_stats = vertices.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.sum((~F.col("is_page")).cast("long")).alias("n_red"),
    )
    return page_stats.join(vertex_stats, list(keys), "full_outer")


def vertices(pages: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Page titles together with every link target, each title once."""
    titles = pages.select(*keys, "title")
    targets = pages.select(*keys, F.explode("links").alias("title"))
    return titles.unionByName(targets).distinct()


def out_degree(pages: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Links per page, zero included."""
    return pages.select(*keys, "title", F.size("links").alias("out_degree"))
