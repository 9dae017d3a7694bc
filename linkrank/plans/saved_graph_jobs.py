"""Jobs over saved graphs and saved rank state (adjacency and state text lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import rank as rk
from linkrank.operators import snapshot as snap
from linkrank.plans import DEFAULT_AS_OF, DEFAULT_ROUNDS
from linkrank.plans.rank_jobs import read_rank_lines, run_rank_job
from linkrank.session import new_output_dir
from linkrank.sources import files
from linkrank.sources.adjacency import (
    adjacency_line,
    parse_adjacency_lines as parse_adjacency,
    read_lines,
    split_first,
    write_lines,
)
from linkrank.sources.rank_state import parse_rank_state_lines as parse_state
from linkrank.sources.rank_state import rank_line, state_line
from linkrank.sources.tables import read_adjacency_lines, read_revisions, read_state_lines


def parse_adjacency_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """A saved adjacency file as one row per page: title, links, n_lines."""
    return parse_adjacency(read_adjacency_lines(spark, data_dir))


def _lines_with_title(spark: SparkSession, path: str) -> DataFrame:
    lines = read_lines(spark, path)
    title, _ = split_first(F.col("line"), "\t")
    return lines.select(title.alias("title"), "line")


def export_adjacency_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite a dirty adjacency file as canonical lines, one per page."""
    out = out_dir or new_output_dir(spark, "adjacency")
    files.require_new(spark, out)
    pages = parse_adjacency(read_adjacency_lines(spark, data_dir))
    write_lines(pages.select(adjacency_line("title", "links").alias("line")), out)
    return _lines_with_title(spark, out)


def link_snapshot_job(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Build the graph at the cutoff and save it as adjacency lines."""
    out = out_dir or new_output_dir(spark, "snapshot")
    files.require_new(spark, out)
    pages = snap.link_snapshot(read_revisions(spark, data_dir), as_of)
    write_lines(pages.select(adjacency_line("title", "links").alias("line")), out)
    return read_lines(spark, out)


def pagerank_from_adjacency(
    spark: SparkSession, data_dir: str, rounds: int = DEFAULT_ROUNDS, out_dir: str | None = None
) -> DataFrame:
    """Rank a saved adjacency file for a fixed number of rounds; writes rank lines."""
    rk.check_rounds(rounds)
    out = out_dir or new_output_dir(spark, "adjacency_ranks")
    pages = parse_adjacency(read_adjacency_lines(spark, data_dir)).select("title", "links")
    return run_rank_job(spark, pages, rounds, out, write_graph=False, settings=f"adjacency {data_dir}")


def parse_rank_state_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved state lines as title, score and links (NULL links for non-pages)."""
    return parse_state(read_state_lines(spark, data_dir))


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each page of the saved state sends along each of its links."""
    state = parse_state(read_state_lines(spark, data_dir)).where(F.size("links") > 0)
    return state.select(
        F.col("title").alias("src"),
        F.explode("links").alias("dst"),
        (F.col("score") / F.size("links")).alias("share"),
    )


def _saved_graph(spark: SparkSession, data_dir: str):
    state = rk.materialize(parse_state(read_state_lines(spark, data_dir)))
    pages = state.where(F.col("links").isNotNull()).select("title", "links")
    others = state.where(F.col("links").isNull()).select("title")
    init = state.select("title", F.col("score").alias("rank"))
    return state, pages, others, init


def pagerank_one_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ranking round over saved state, returning the next state with links."""
    state, pages, others, init = _saved_graph(spark, data_dir)
    ranks = rk.pagerank(pages, 1, init=init, extra_titles=others)
    return ranks.join(pages, "title", "left").select("title", "rank", "links")


def resume_pagerank(
    spark: SparkSession, data_dir: str, rounds: int = DEFAULT_ROUNDS, out_dir: str | None = None
) -> DataFrame:
    """Continue ranking from saved state lines; writes state each round and final lines."""
    rk.check_rounds(rounds)
    out = out_dir or new_output_dir(spark, "resume")
    _, pages, others, init = _saved_graph(spark, data_dir)
    return run_rank_job(spark, pages, rounds, out, init=init, extra_titles=others, write_graph=False, settings=f"state {data_dir}")


def ranks_text_output(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Saved state as the final result file: ``title<TAB>rank`` lines, links dropped."""
    out = out_dir or new_output_dir(spark, "ranks")
    files.require_new(spark, out)
    state = parse_state(read_state_lines(spark, data_dir))
    write_lines(state.select(rank_line("title", "score").alias("line")), out)
    back = read_rank_lines(spark, out)
    return back.select("title", "rank", rank_line("title", "rank").alias("line"))


def export_rank_state(
    spark: SparkSession,
    data_dir: str,
    as_of: str = DEFAULT_AS_OF,
    rounds: int = 2,
    out_dir: str | None = None,
) -> DataFrame:
    """Rank for some rounds and save the state as lines a later run resumes from."""
    out = out_dir or new_output_dir(spark, "state")
    files.require_new(spark, out)
    pages = rk.materialize(snap.link_snapshot(read_revisions(spark, data_dir), as_of).select("title", "links"))
    ranks = rk.pagerank(pages, rounds)
    full = ranks.join(pages, "title", "left").select("title", "rank", "links")
    write_lines(full.select(state_line("title", "rank", "links").alias("line")), out)
    back = parse_state(read_lines(spark, out))
    return back.select(
        "title", F.col("score").alias("rank"), "links", state_line("title", "score", "links").alias("line")
    )
