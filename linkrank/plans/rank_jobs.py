"""Restartable ranking jobs that leave every round's state on storage.

Output folder layout::

    <out>/adjacency/          the graph as adjacency lines (round 0)
    <out>/state/round=00001/  rank state after round 1 (Parquet: title, rank)
    ...
    <out>/ranks/              final ``title<TAB>rank`` lines

A run that stops part-way is restarted with the same arguments: it reads
the newest completed round and continues from there.  Finished outputs are
never overwritten; a round folder left incomplete by a crash is not reused,
the round is written again beside it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import rank as rk
from linkrank.sources import files
from linkrank.sources.adjacency import read_lines, write_adjacency, write_lines
from linkrank.sources.rank_state import rank_line

_ROUND_DIR = re.compile(r"round=(\d{5})(\..*)?$")


def _last_completed_round(spark: SparkSession, state_dir: str, rounds: int) -> tuple[int, str | None]:
    best, best_path = 0, None
    for name in files.child_names(spark, state_dir):
        m = _ROUND_DIR.match(name)
        if not m:
            continue
        k = int(m.group(1))
        path = f"{state_dir}/{name}"
        if k < rounds and k > best and files.completed(spark, path):
            best, best_path = k, path
    return best, best_path


def _round_path(spark: SparkSession, state_dir: str, k: int) -> str:
    path = f"{state_dir}/round={k:05d}"
    if files.exists(spark, path):
        path = f"{path}.{uuid.uuid4().hex[:8]}"
    return path


def _publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Write to a folder of its own and rename it, so that ``path`` is whole or not there.

    What an interrupted writer left at ``path`` is set aside.
    """
    fresh = f"{path}.{uuid.uuid4().hex[:8]}"
    write(fresh)
    if files.exists(spark, path):
        files.rename(spark, path, f"{fresh}.unfinished")
    files.rename(spark, fresh, path)


def _check_settings(spark: SparkSession, path: str, settings: str) -> None:
    """Remember what a run ranks, or refuse to continue one that ranks something else."""
    if files.completed(spark, path):
        before = spark.read.text(path, wholetext=True).first()[0].rstrip("\n")
        if before != settings:
            raise ValueError(f"this folder holds another run: {before!r}, not {settings!r}")
    else:
        line = spark.createDataFrame([(settings,)], "value string").coalesce(1)
        _publish(spark, path, lambda fresh: line.write.text(fresh))


def run_rank_job(
    spark: SparkSession,
    pages: DataFrame,
    rounds: int,
    out_dir: str,
    init: DataFrame | None = None,
    extra_titles: DataFrame | None = None,
    write_graph: bool = True,
    settings: str = "",
) -> DataFrame:
    """Rank ``pages`` (title, links) for ``rounds`` rounds, writing as it goes.

    ``settings`` says what is ranked; a folder begun with other settings or
    rounds is refused.  Returns the final ranks (title, rank) read back from
    the written lines.
    """
    rk.check_rounds(rounds)
    ranks_dir = f"{out_dir}/ranks"
    if files.completed(spark, ranks_dir):
        raise FileExistsError(f"output folder already exists: {ranks_dir}")
    _check_settings(spark, f"{out_dir}/settings", f"{settings}, {rounds} rounds")
    adjacency_dir = f"{out_dir}/adjacency"
    if write_graph and files.completed(spark, adjacency_dir):
        pages = rk.materialize(_saved_pages(spark, adjacency_dir))
    else:
        # The graph is written and ranked from one materialised copy, so the
        # input behind it is read once.
        pages = rk.materialize(pages.select("title", "links"))
        if write_graph:
            _publish(spark, adjacency_dir, lambda path: write_adjacency(pages, path))
    state_dir = f"{out_dir}/state"
    done, done_path = _last_completed_round(spark, state_dir, rounds)
    if done_path is not None:
        init = spark.read.parquet(done_path).select("title", "rank")

    graph = rk.build_graph(pages, extra_titles=extra_titles, stored=True)

    def save(k: int, state: DataFrame) -> DataFrame | None:
        if k == rounds:
            return None
        path = _round_path(spark, state_dir, k)
        state.select("title", "rank").write.mode("errorifexists").parquet(path)
        return None

    final = rk.iterate(graph, rounds, init=init, on_round=save, start_round=done)
    _publish(spark, ranks_dir, lambda path: write_lines(final.select(rank_line("title", "rank").alias("line")), path))
    graph.release()
    return read_rank_lines(spark, ranks_dir)


def _at_last_tab() -> tuple[Column, Column]:
    """Both sides of a line's last tab; titles may hold tabs, what follows them never does."""
    after = F.substring_index("line", "\t", -1)
    return F.substr("line", F.lit(1), F.length("line") - F.length(after) - 1), after


def _saved_pages(spark: SparkSession, path: str) -> DataFrame:
    """The (title, links) that write_adjacency wrote."""
    title, after = _at_last_tab()
    links = F.filter(F.split(after, " "), lambda x: ~x.isin("", "MAIN"))
    return read_lines(spark, path).select(title.alias("title"), links.alias("links"))


def read_rank_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``title<TAB>rank`` lines back as (title, rank)."""
    title, after = _at_last_tab()
    return read_lines(spark, path).select(title.alias("title"), after.cast("double").alias("rank"))
