"""The grouping job: pages at a cutoff grouped by first mention, with seeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.timestamps import parse_cutoff
from linkrank.operators import groups as gr
from linkrank.operators import rank as rk
from linkrank.operators import snapshot as snap
from linkrank.operators.revisions import latest_revision, valid_revisions
from linkrank.plans import DEFAULT_AS_OF, DEFAULT_ROUNDS, STANDARD_CUTOFFS
from linkrank.session import new_output_dir
from linkrank.sources import files
from linkrank.sources.grouped_pages import read_grouped_pages, write_grouped_pages
from linkrank.sources.tables import read_revisions


def _latest_and_pages(spark: SparkSession, data_dir: str, as_of: str):
    cut = parse_cutoff(as_of)
    latest = rk.materialize(latest_revision(valid_revisions(read_revisions(spark, data_dir), cut)))
    pages = rk.materialize(snap.snapshot_detail(latest).select("title", "article_id", "links"))
    return latest, pages


def degree_seed(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Raw link count and seed score of every article's latest revision."""
    return gr.degree_seed(latest_revision(valid_revisions(read_revisions(spark, data_dir), parse_cutoff(as_of))))


def link_groups(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """First-mention group of every title at the cutoff."""
    _, pages = _latest_and_pages(spark, data_dir, as_of)
    return gr.link_groups(pages)


def _pages_by_group(spark: SparkSession, data_dir: str, as_of: str):
    latest, pages = _latest_and_pages(spark, data_dir, as_of)
    groups = gr.link_groups(pages)
    return groups, gr.pages_by_group(pages, groups, gr.degree_seed(latest))


def pages_by_group(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each page with its group, cleaned links and raw seed."""
    return _pages_by_group(spark, data_dir, as_of)[1]


def group_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One summary row per link group."""
    groups, grouped = _pages_by_group(spark, data_dir, as_of)
    return gr.group_summary(groups, grouped)


def grouped_pages_job(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Write pages clustered by group and ordered by title, plus a summary per group.

    ``<out>/pages`` is range-partitioned on (group_id, title) and sorted
    inside each file, so a group's pages are contiguous; ``<out>/summary``
    holds one row per group.  Returns the pages as read back.
    """
    out = out_dir or new_output_dir(spark, "grouped_pages")
    files.require_new(spark, out)
    groups, grouped = _pages_by_group(spark, data_dir, as_of)
    grouped = rk.materialize(grouped)
    write_grouped_pages(grouped, f"{out}/pages")
    gr.group_summary(groups, grouped).write.mode("errorifexists").parquet(f"{out}/summary")
    return read_grouped_pages(spark, f"{out}/pages")


def group_rank_totals(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Total rank and top title of each first-mention group."""
    _, pages = _latest_and_pages(spark, data_dir, as_of)
    ranks = rk.pagerank(pages.select("title", "links"), rounds)
    return gr.group_rank_totals(gr.link_groups(pages), ranks).select(
        "group_id", "n_titles", "rank_sum", "top_title"
    )


def group_rank_totals_over_time(
    spark: SparkSession,
    data_dir: str,
    cutoffs=STANDARD_CUTOFFS,
    rounds: int = DEFAULT_ROUNDS,
) -> DataFrame:
    """Total rank and top title of every first-mention group at several cutoffs.

    All snapshots are grouped and ranked together, keyed by cutoff, so the
    pointer-jumping passes and the ranking rounds are shared by every date.
    One row per (as_of, group_id).
    """
    rk.check_rounds(rounds)
    pages = rk.materialize(snap.link_snapshots(read_revisions(spark, data_dir), list(cutoffs)))
    groups = gr.link_groups(pages, keys=["cutoff"])
    ranks = rk.pagerank(pages.select("cutoff", "title", "links"), rounds, keys=["cutoff"])
    totals = gr.group_rank_totals(groups, ranks, keys=["cutoff"])
    return totals.select(F.col("cutoff").alias("as_of"), "group_id", "n_titles", "rank_sum", "top_title")
