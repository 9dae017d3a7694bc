"""Ranks, snapshots and histories on a small hand-checked revision history."""

import pytest

from linkrank.jobs import JOBS
from tests.tables import HISTORY, data_folder, dump_text, revision

R5_2002 = {"A": 0.15, "B": 0.2775, "C": 0.2679375, "X": 0.2679375}
R5_2009 = {"A": 0.4591875, "B": 0.15, "C": 0.21375, "D": 0.540309375, "F": 0.15, "X": 0.21375}
HISTORY_2007 = {
    1: {"A": 1.0, "B": 0.575, "C": 1.0, "D": 0.15, "X": 0.575},
    2: {"A": 1.0, "B": 0.575, "C": 0.819375, "D": 0.15, "X": 0.394375},
    3: {"A": 0.84646875, "B": 0.575, "C": 0.819375, "D": 0.15, "X": 0.394375},
    4: {"A": 0.84646875, "B": 0.50974921875, "C": 0.75412421875, "D": 0.15, "X": 0.394375},
    5: {"A": 0.7910055859375, "B": 0.50974921875, "C": 0.72639263671875, "D": 0.15, "X": 0.36664341796875},
}


@pytest.fixture(scope="module")
def history(spark):
    return data_folder(spark, revisions=HISTORY)


def ranks(df):
    return {r["title"]: r["rank"] for r in df.collect()}


def assert_ranks(got, expected):
    assert set(got) == set(expected)
    for t, v in expected.items():
        assert got[t] == pytest.approx(v, abs=1e-10), t


def test_snapshots_at_three_cutoffs(spark, history):
    def snap(as_of):
        return {r["title"]: list(r["links"]) for r in JOBS["link_snapshot"](spark, history, as_of).collect()}

    assert snap("2002-01-01T00:00:00Z") == {"A": ["B"], "B": ["C", "X"]}
    assert snap("2007-01-01T00:00:00Z") == {"A": ["B", "C"], "B": ["C", "X"], "C": ["A"], "D": []}
    assert snap("2009-01-01T00:00:00Z") == {"A": ["D"], "B": ["C", "X"], "C": ["A"], "D": [], "F": ["A"]}


def test_ranks_at_cutoffs(spark, history):
    assert_ranks(ranks(JOBS["pagerank_as_of"](spark, history, "2002-01-01T00:00:00Z", 5)), R5_2002)
    assert_ranks(ranks(JOBS["pagerank_as_of"](spark, history, "2007-01-01T00:00:00Z", 5)), HISTORY_2007[5])
    assert_ranks(ranks(JOBS["pagerank_as_of"](spark, history, "2009-01-01T00:00:00Z", 5)), R5_2009)


def test_ranks_at_all_cutoffs_in_one_job(spark, history):
    rows = JOBS["pagerank_at_reference_cutoffs"](spark, history).collect()
    by_cut = {}
    for r in rows:
        by_cut.setdefault(r["cutoff"].year, {})[r["title"]] = r["rank"]
    assert_ranks(by_cut[2002], R5_2002)
    assert_ranks(by_cut[2007], HISTORY_2007[5])
    assert_ranks(by_cut[2009], R5_2009)


def test_rank_history(spark, history):
    rows = JOBS["rank_history"](spark, history, "2007-01-01T00:00:00Z", 5).collect()
    for k, expected in HISTORY_2007.items():
        assert_ranks({r["title"]: r["rank"] for r in rows if r["round"] == k}, expected)


def test_rank_mass_law(spark, history):
    rows = sorted(JOBS["rank_mass_by_round"](spark, history, "2009-01-01T00:00:00Z", 5).collect())
    assert [r["round"] for r in rows] == list(range(6))
    assert rows[0]["rank_sum"] == rows[0]["n_vertices"] == 6
    for a, b in zip(rows, rows[1:]):
        assert b["rank_sum"] == pytest.approx(0.15 * a["n_vertices"] + 0.85 * a["sending_sum"], abs=1e-12)


def test_until_converged_reaches_fixed_point(spark, history):
    rows = JOBS["pagerank_until_converged"](spark, history, "2009-01-01T00:00:00Z").collect()
    # 2009 graph: A->D, B->C,X, C->A, F->A, D none; solve the fixed point directly.
    b = f = 0.15
    c = x = 0.15 + 0.85 * b / 2
    a = 0.15 + 0.85 * (c + f)
    d = 0.15 + 0.85 * a
    expected = {"A": a, "B": b, "C": c, "D": d, "F": f, "X": x}
    for r in rows:
        assert r["rank"] == pytest.approx(expected[r["title"]], rel=1e-6)
    assert len({r["rounds"] for r in rows}) == 1


def test_dump_gives_same_ranks(spark, history):
    folder = data_folder(spark, dump_chunks=[(1, "dumps/a.txt", dump_text(HISTORY[:5])), (2, "dumps/b.txt", "\n" + dump_text(HISTORY[5:]))])
    got = ranks(JOBS["pagerank_as_of_from_dump"](spark, folder, "2009-01-01T00:00:00Z", 5))
    assert_ranks(got, R5_2009)


def test_bad_cutoff_and_rounds_fail_early(spark, history):
    for bad in ["2007-01-01", "2007-02-30T00:00:00Z", "2007-01-01 00:00:00Z", "x"]:
        with pytest.raises(ValueError):
            JOBS["pagerank_as_of"](spark, history, bad, 5)
    with pytest.raises(ValueError):
        JOBS["pagerank_as_of"](spark, history, "2007-01-01T00:00:00Z", 0)


def test_ties_collisions_and_separators(spark):
    rows = [
        revision(7, 70, "P", "2003-01-01T00:00:00Z", "MAIN Q"),
        revision(7, 71, "P", "2003-01-01T00:00:00Z", "MAIN R"),
        revision(8, 80, "T", "2003-01-01T00:00:00Z", "MAIN A"),
        revision(9, 90, "T", "2004-01-01T00:00:00Z", "MAIN B"),
        revision(10, 100, "S", "2004-01-01T00:00:00Z", "MAIN  A  B\t\tMAIN S "),
        revision(11, 110, "U", "2006-02-30T00:00:00Z", "MAIN A"),
        revision(11, 111, "U", "2006-01-23T02:39:36Zx", "MAIN A"),
        revision(11, 112, "U", None, "MAIN A"),
        revision(12, 120, "N", "2005-01-01T00:00:00Z", None),
    ]
    folder = data_folder(spark, revisions=rows)
    snap = {r["title"]: (r["article_id"], list(r["links"])) for r in JOBS["link_snapshot"](spark, folder, "2009-01-01T00:00:00Z").collect()}
    assert snap == {"P": (7, ["R"]), "T": (9, ["B"]), "S": (10, ["A", "B"]), "N": (12, [])}
    shared = {(r["title"], r["article_id"]): r["kept"] for r in JOBS["shared_titles"](spark, folder, "2009-01-01T00:00:00Z").collect()}
    assert shared == {("T", 8): False, ("T", 9): True}
    faults = {r["rev_id"]: r["reason"] for r in JOBS["invalid_timestamp_revisions"](spark, folder).collect()}
    assert faults == {110: "calendar", 111: "shape", 112: "null"}


def test_yearly_ranks_equal_single_cutoffs(spark, history):
    rows = JOBS["yearly_ranks"](spark, history, 2002, 2009, 5).collect()
    by_year = {}
    for r in rows:
        by_year.setdefault(r["as_of"].year, {})[r["title"]] = r["rank"]
    assert_ranks(by_year[2002], R5_2002)
    assert_ranks(by_year[2007], HISTORY_2007[5])
    assert_ranks(by_year[2009], R5_2009)
    single = ranks(JOBS["pagerank_as_of"](spark, history, "2005-01-01T00:00:00Z", 5))
    assert_ranks(by_year[2005], single)
