"""Adjacency and rank-state text: parsing, exporting and the round-trip laws."""

import os

import pytest

from linkrank.jobs import JOBS
from tests.tables import data_folder

# Made-up saved graph lines, with a space instead of the tab, a repeated
# line, a self link, doubled spaces and an empty line.
ADJ = ["A\tMAIN B C", "A\tMAIN B C", "A\tMAIN  D A", "B\tMAIN ", "C MAIN A", "", "\tMAIN A", 'Q"--!--\tMAIN A']
STATE = ["A\t1.0--!--MAIN B C", "B\t0.575--!--MAIN ", "X\t4.0E-1--!--", "Y\tn/a--!--MAIN A", "Z\t0.3--MAIN A",
         "X\t0.2--!--", ""]


def test_parse_adjacency(spark):
    folder = data_folder(spark, adjacency_lines=[(x,) for x in ADJ])
    got = {r["title"]: (list(r["links"]), r["n_lines"]) for r in JOBS["parse_adjacency_lines"](spark, folder).collect()}
    assert got == {"A": (["B", "C", "D"], 2), "B": ([], 1), 'Q"--!--': (["A"], 1)}


def test_export_adjacency_reads_back(spark, out_dir):
    folder = data_folder(spark, adjacency_lines=[(x,) for x in ADJ])
    lines = {r["title"]: r["line"] for r in JOBS["export_adjacency_lines"](spark, folder, out_dir).collect()}
    assert lines["B"] == "B\tMAIN " and lines["A"] == "A\tMAIN B C D"
    again = data_folder(spark, adjacency_lines=[(x,) for x in lines.values()])
    parsed = {r["title"]: (list(r["links"]), r["n_lines"]) for r in JOBS["parse_adjacency_lines"](spark, again).collect()}
    assert parsed == {"A": (["B", "C", "D"], 1), "B": ([], 1), 'Q"--!--': (["A"], 1)}
    with pytest.raises(Exception):
        JOBS["export_adjacency_lines"](spark, folder, out_dir)


def test_parse_state_and_one_round(spark):
    folder = data_folder(spark, state_lines=[(x,) for x in STATE])
    got = {r["title"]: (r["score"], r["links"]) for r in JOBS["parse_rank_state_lines"](spark, folder).collect()}
    assert got == {"A": (1.0, ["B", "C"]), "B": (0.575, []), "X": (0.4, None)}
    nxt = {r["title"]: (r["rank"], r["links"]) for r in JOBS["pagerank_one_round"](spark, folder).collect()}
    assert nxt["B"][0] == pytest.approx(0.15 + 0.85 * 0.5) and nxt["C"] == (pytest.approx(0.575), None)
    assert nxt["A"] == (pytest.approx(0.15), ["B", "C"]) and nxt["X"] == (pytest.approx(0.15), None)
    shares = sorted(tuple(r) for r in JOBS["rank_contributions"](spark, folder).collect())
    assert shares == [("A", "B", 0.5), ("A", "C", 0.5)]


def test_export_then_resume_equals_more_rounds(spark, sf001, out_dir):
    state = JOBS["export_rank_state"](spark, sf001, "2007-01-01T00:00:00Z", 2, out_dir).collect()
    lines = [(r["line"],) for r in state]
    folder = data_folder(spark, state_lines=lines)
    parsed = {r["title"]: (r["score"], r["links"]) for r in JOBS["parse_rank_state_lines"](spark, folder).collect()}
    assert parsed == {r["title"]: (r["rank"], r["links"]) for r in state}
    resumed = {r["title"]: r["rank"] for r in JOBS["resume_pagerank"](spark, folder, 3, out_dir + "-resume").collect()}
    direct = {r["title"]: r["rank"] for r in JOBS["pagerank_as_of"](spark, sf001, "2007-01-01T00:00:00Z", 5).collect()}
    assert resumed.keys() == direct.keys()
    for t, v in direct.items():
        assert resumed[t] == pytest.approx(v, rel=1e-12)
    assert sorted(os.listdir(os.path.join(out_dir + "-resume", "state"))) == ["round=00001", "round=00002"]


def test_snapshot_job_then_rank_equals_direct(spark, sf001, out_dir):
    lines = [(r["line"],) for r in JOBS["link_snapshot_job"](spark, sf001, "2007-01-01T00:00:00Z", out_dir).collect()]
    folder = data_folder(spark, adjacency_lines=lines)
    from_file = {r["title"]: r["rank"] for r in JOBS["pagerank_from_adjacency"](spark, folder, 5).collect()}
    direct = {r["title"]: r["rank"] for r in JOBS["pagerank_as_of"](spark, sf001, "2007-01-01T00:00:00Z", 5).collect()}
    assert from_file.keys() == direct.keys()
    for t, v in direct.items():
        assert from_file[t] == pytest.approx(v, rel=1e-12)


def test_rank_text_reads_back_exactly(spark, sf001, out_dir):
    rows = JOBS["ranks_text_output"](spark, sf001, out_dir).collect()
    parsed = {r["title"]: r["score"] for r in JOBS["parse_rank_state_lines"](spark, sf001).collect()}
    assert {r["title"]: r["rank"] for r in rows} == parsed
    for r in rows:
        assert float(r["line"].split("\t")[-1]) == r["rank"]
