"""First-mention groups, seeds and the grouping job."""

import pytest

from linkrank.jobs import JOBS
from linkrank.operators import groups as gr
from tests.tables import data_folder, revision

PAGES = [(1, "A", ["B"]), (2, "B", ["C"]), (3, "D", ["A", "E"]), (4, "C", []), (5, "G", ["E"])]


def test_first_mention_is_not_connected_components(spark):
    pages = spark.createDataFrame(PAGES, "article_id long, title string, links array<string>")
    got = {r["title"]: (r["group_id"], r["is_page"]) for r in gr.link_groups(pages).collect()}
    assert got == {"A": (1, True), "B": (1, True), "C": (1, True), "D": (3, True),
                   "E": (3, False), "G": (5, True)}


def test_long_chain_settles(spark):
    n = 300
    pages = spark.createDataFrame(
        [(i, f"t{i}", [f"t{i + 1}"]) for i in range(1, n + 1)], "article_id long, title string, links array<string>"
    )
    got = {r["group_id"] for r in gr.link_groups(pages).collect()}
    assert got == {1}


@pytest.fixture(scope="module")
def grouped(spark):
    rows = [revision(a, a * 10, t, "2003-01-01T00:00:00Z", "MAIN " + " ".join(links)) for a, t, links in PAGES]
    rows.append(revision(1, 11, "A", "2004-01-01T00:00:00Z", "MAIN B B A"))
    return data_folder(spark, revisions=rows)


def test_seed_counts_raw_links(spark, grouped):
    seeds = {r["article_id"]: (r["n_links"], r["seed"]) for r in JOBS["degree_seed"](spark, grouped).collect()}
    assert seeds[1] == (3, pytest.approx(0.15 + 0.85 * 3))
    assert seeds[4] == (0, pytest.approx(0.15))


def test_summary_and_job(spark, grouped, out_dir):
    summary = {r["group_id"]: r for r in JOBS["group_summary"](spark, grouped).collect()}
    assert summary[1]["n_pages"] == 3 and summary[1]["n_titles"] == 3
    assert [m["title"] for m in summary[1]["members"]] == ["A", "B", "C"]
    assert summary[3]["n_titles"] == 2 and summary[3]["n_pages"] == 1
    back = JOBS["grouped_pages_job"](spark, grouped, out_dir=out_dir).collect()
    assert sorted((r["group_id"], r["title"]) for r in back) == [(1, "A"), (1, "B"), (1, "C"), (3, "D"), (5, "G")]
    totals = {r["group_id"]: r for r in JOBS["group_rank_totals"](spark, grouped).collect()}
    assert totals[1]["n_titles"] == 3 and totals[5]["top_title"] == "G"


def test_groups_over_time_equal_single_cutoffs(spark, sf0001):
    rows = JOBS["group_rank_totals_over_time"](spark, sf0001).collect()
    for cut in ("2002-01-01T00:00:00Z", "2007-01-01T00:00:00Z", "2009-01-01T00:00:00Z"):
        year = int(cut[:4])
        got = {r["group_id"]: (r["n_titles"], r["top_title"], r["rank_sum"]) for r in rows if r["as_of"].year == year}
        single = {r["group_id"]: (r["n_titles"], r["top_title"], r["rank_sum"])
                  for r in JOBS["group_rank_totals"](spark, sf0001, cut).collect()}
        assert got.keys() == single.keys()
        for g, (n, top, total) in single.items():
            assert got[g][:2] == (n, top)
            assert got[g][2] == pytest.approx(total, rel=1e-12)
