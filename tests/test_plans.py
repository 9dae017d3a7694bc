"""Physical plans: filters reach the scan, no Python or Cartesian work, rounds move little."""

import pytest

from linkrank.jobs import JOBS
from linkrank.operators import rank as rk
from linkrank.operators import snapshot as snap
from linkrank.sources.tables import read_revisions


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["link_snapshot", "snapshot_vertices", "revisions_as_of", "latest_revision_as_of", "word_count_per_page",
     "parse_dump_records", "parse_adjacency_lines", "parse_rank_state_lines", "editor_activity", "link_snapshot"],
)
def test_no_python_or_cartesian(spark, sf0001, name):
    text = plan_text(JOBS[name](spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_cutoff_reaches_parquet_scan(spark, sf0001):
    df = JOBS["link_snapshot"](spark, sf0001, "2007-01-01T00:00:00Z")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(ts_text,2007-01-01T00:00:00Z)" in text
    schema = text.split("ReadSchema: ")[1].split()[0]
    assert "editor" not in schema and "ingested_at" not in schema
    assert "ts_text" in schema and "main" in schema


def test_round_shuffles_only_senders_and_sums(spark, sf0001):
    pages = snap.link_snapshot(read_revisions(spark, sf0001), "2007-01-01T00:00:00Z")
    graph = rk.build_graph(pages)
    state = rk.materialize(rk.initial_state(graph))
    text = plan_text(rk.rank_round(graph, state))
    graph.release()
    exchanges = [ln for ln in text.split("\n") if "Exchange hashpartitioning" in ln and "REPARTITION" not in ln]
    assert len(exchanges) == 2, text
    assert "BroadcastExchange" not in text
