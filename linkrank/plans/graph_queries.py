"""Questions about the link graph at a cutoff: edges, degrees, red links, growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.timestamps import parse_cutoff
from linkrank.operators import communities, distances, page_states, related, round_trips
from linkrank.operators import snapshot as snap
from linkrank.operators.rank import materialize
from linkrank.operators.revisions import latest_at_cutoffs, latest_revision, valid_revisions
from linkrank.plans import DEFAULT_AS_OF
from linkrank.session import new_output_dir
from linkrank.sources.tables import read_page_states, read_revisions


def link_snapshot(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per page at the cutoff: title, article_id, cleaned sorted links."""
    return snap.link_snapshot(read_revisions(spark, data_dir), as_of)


def snapshot_edges(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per link at the cutoff with the sender's out-degree."""
    return snap.snapshot_edges(snap.link_snapshot(read_revisions(spark, data_dir), as_of))


def _vertices(spark: SparkSession, data_dir: str, as_of: str) -> DataFrame:
    return snap.snapshot_vertices(snap.link_snapshot(read_revisions(spark, data_dir), as_of))


def out_degree(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned link count of every page, zero included."""
    pages = snap.link_snapshot(read_revisions(spark, data_dir), as_of)
    return pages.select("title", F.size("links").alias("out_degree"))


def in_degree(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Inlink count of every vertex, and whether it is a page."""
    return _vertices(spark, data_dir, as_of).select("title", "in_degree", F.col("is_page").alias("has_page"))


def snapshot_vertices(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every vertex with is_page, out_degree (NULL for non-pages) and in_degree."""
    return _vertices(spark, data_dir, as_of).select("title", "is_page", "out_degree", "in_degree")


def red_links(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Linked titles without a page, with how many pages want them."""
    return snap.red_links(_vertices(spark, data_dir, as_of))


def orphan_pages(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Pages nobody links to."""
    return snap.orphan_pages(_vertices(spark, data_dir, as_of))


def most_linked_titles(
    spark: SparkSession, data_dir: str, as_of: str = "2009-01-01T00:00:00Z", k: int = 100
) -> DataFrame:
    """The k most linked vertices, ties broken by title."""
    return snap.most_linked_titles(_vertices(spark, data_dir, as_of), k)


def case_only_link_misses(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Red links that would hit a page if letter case were ignored."""
    return snap.case_only_link_misses(_vertices(spark, data_dir, as_of))


def snapshot_stats(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row of size and cleaning figures for the snapshot at the cutoff."""
    cut = parse_cutoff(as_of)
    revisions = read_revisions(spark, data_dir)
    valid = valid_revisions(revisions, cut).withColumn("cutoff", cut.literal)
    n_revisions = valid.groupBy("cutoff").agg(F.count_distinct("rev_id").alias("n_revisions"))
    latest = latest_revision(valid, ["cutoff"])
    n_articles = latest.groupBy("cutoff").agg(F.count(F.lit(1)).alias("n_articles"))
    profile = snap.snapshot_profile(snap.snapshot_detail(latest, ["cutoff"]), ["cutoff"])
    base = spark.range(1).select(cut.literal.alias("cutoff"))
    joined = base.join(n_revisions, "cutoff", "left").join(n_articles, "cutoff", "left").join(
        profile, "cutoff", "left"
    )
    cols = ["n_revisions", "n_articles", "n_pages", "n_dangling", "n_edges", "n_vertices", "n_red", "n_self", "n_repeats"]
    return joined.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def year_starts(first: int = 2002, last: int = 2011) -> list[str]:
    return [f"{y:04d}-01-01T00:00:00Z" for y in range(first, last + 1)]


def snapshot_growth_by_year(
    spark: SparkSession, data_dir: str, first_year: int = 2002, last_year: int = 2011
) -> DataFrame:
    """Pages, edges, vertices and red links at the start of every year."""
    cutoffs = year_starts(first_year, last_year)
    latest = latest_at_cutoffs(read_revisions(spark, data_dir), cutoffs)
    profile = snap.snapshot_profile(snap.snapshot_detail(latest, ["cutoff"]), ["cutoff"])
    all_cuts = spark.createDataFrame([(c,) for c in cutoffs], "c string").select(
        F.to_timestamp_ntz(F.col("c"), F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")).alias("as_of")
    )
    joined = all_cuts.join(profile.withColumnRenamed("cutoff", "as_of"), "as_of", "left")
    cols = ["n_pages", "n_edges", "n_vertices", "n_red"]
    return joined.select("as_of", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def snapshot_edge_diff(
    spark: SparkSession,
    data_dir: str,
    date_from: str = "2007-01-01T00:00:00Z",
    date_to: str = "2009-01-01T00:00:00Z",
) -> DataFrame:
    """Links present at exactly one of two cutoffs, marked added or removed."""
    a, b = parse_cutoff(date_from), parse_cutoff(date_to)
    pages = snap.link_snapshots(read_revisions(spark, data_dir), [date_from, date_to])
    edges = snap.snapshot_edges(pages, ["cutoff"])
    flags = edges.groupBy("src", "dst").agg(
        F.max((F.col("cutoff") == a.literal).cast("int")).alias("at_from"),
        F.max((F.col("cutoff") == b.literal).cast("int")).alias("at_to"),
    )
    return flags.where(F.col("at_from") != F.col("at_to")).select(
        "src", "dst", F.when(F.col("at_to") == 1, F.lit("added")).otherwise(F.lit("removed")).alias("change")
    )


def click_distances(
    spark: SparkSession, data_dir: str, as_of: str = "2009-01-01T00:00:00Z", start: str = "Main_Index"
) -> DataFrame:
    """Clicks from the start page to every title, null where no path leads."""
    return distances.click_distances(materialize(link_snapshot(spark, data_dir, as_of)), start)


def related_pages(spark: SparkSession, data_dir: str, as_of: str = "2009-01-01T00:00:00Z", k: int = 10) -> DataFrame:
    """The k pages most often linked together with each page."""
    return related.related_pages(materialize(link_snapshot(spark, data_dir, as_of)), k)


def misspelt_links(spark: SparkSession, data_dir: str, as_of: str = "2009-01-01T00:00:00Z") -> DataFrame:
    """Linked titles without a page that are one wrong, missing or extra character away from a page."""
    pages = link_snapshot(spark, data_dir, as_of)
    return page_states.misspelt_links(page_states.with_state(pages, read_page_states(spark, data_dir), as_of))


def round_trip_pages(spark: SparkSession, data_dir: str, as_of: str = "2009-01-01T00:00:00Z") -> DataFrame:
    """The part of the graph each title belongs to: titles that lead to each other both ways."""
    pages = materialize(link_snapshot(spark, data_dir, as_of))
    return round_trips.round_trip_parts(snap.snapshot_edges(pages), snap.vertices(pages))


def link_communities(
    spark: SparkSession, data_dir: str, as_of: str = "2009-01-01T00:00:00Z", out_dir: str | None = None
) -> DataFrame:
    """The wiki's topics: groups of titles linked much more with each other than with the rest.

    Writes ``<out>/communities`` and, beside it, their ``modularity``.
    """
    out = out_dir or new_output_dir(spark, "link_communities")
    pages = materialize(link_snapshot(spark, data_dir, as_of))
    found, quality = communities.link_communities(snap.snapshot_edges(pages), snap.vertices(pages))
    found.write.parquet(f"{out}/communities")
    spark.createDataFrame([(quality,)], "modularity double").write.parquet(f"{out}/modularity")
    return spark.read.parquet(f"{out}/communities")
