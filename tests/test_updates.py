"""Ranks brought forward in steps, and editors counted from daily summaries."""

import pyarrow.parquet as pq
import pytest

from linkrank.functions.timestamps import parse_cutoff
from linkrank.jobs import JOBS
from linkrank.operators import rank as rk
from linkrank.operators.editor_days import add_editor_days, editors_in_periods
from linkrank.operators.revisions import valid_revisions
from linkrank.plans.graph_queries import link_snapshot
from linkrank.plans.rank_updates import store_ranks, update_ranks
from linkrank.plans.revision_queries import calendar_periods
from linkrank.sources.tables import read_revisions


def fixed_point(pages):
    """Ranks that the update rule no longer changes, in plain Python."""
    ranks = dict.fromkeys([*pages, *(t for links in pages.values() for t in links)], 1.0)
    for _ in range(300):
        received = dict.fromkeys(ranks, 0.15)
        for title, links in pages.items():
            for target in links:
                received[target] += 0.85 * ranks[title] / len(links)
        ranks = received
    return ranks


def test_updated_ranks_stay_close_over_several_dates(spark, sf0001, out_dir):
    dates = ["2006-01-01T00:00:00Z", "2006-06-01T00:00:00Z", "2006-06-02T00:00:00Z", "2008-12-01T00:00:00Z"]
    revisions = read_revisions(spark, sf0001)
    store_ranks(spark, revisions, dates[0], f"{out_dir}/0")
    passed = []
    for i, (a, b) in enumerate(zip(dates, dates[1:])):
        newer = valid_revisions(revisions, b).where(f"ts > '{parse_cutoff(a).when}'").drop("ts")
        passed.append(update_ranks(spark, f"{out_dir}/{i}", newer, f"{out_dir}/{i + 1}"))
    want = fixed_point({r["title"]: r["links"] for r in link_snapshot(spark, sf0001, dates[-1]).collect()})
    got = {r["title"]: r["rank"] for r in spark.read.parquet(f"{out_dir}/{len(dates) - 1}/ranks").collect()}
    assert set(got) == set(want)
    assert all(got[t] == pytest.approx(want[t], rel=1e-6) for t in want)
    # A day changes little, and costs little.
    assert passed[1] < passed[0] / 2


def test_ranks_that_swing_settle_in_few_rounds(spark):
    # Rank goes to and fro between a hub and its pages, so plain rounds need about 100.
    pages = {"hub": [f"p{i:03}" for i in range(200)], **{f"p{i:03}": ["hub"] for i in range(200)}, "p000": ["hub", "red"], "alone": []}
    ranks, rounds = rk.until_converged(spark.createDataFrame(list(pages.items()), "title string, links array<string>"))
    got, want = {r["title"]: r["rank"] for r in ranks.collect()}, fixed_point(pages)
    assert set(got) == set(want) and got["alone"] == 0.15
    assert all(got[t] == pytest.approx(want[t], rel=1e-6) for t in want)
    assert rounds <= 20


def test_titles_with_one_number_are_numbered_again(spark, monkeypatch):
    number = rk.title_number
    monkeypatch.setattr(rk, "title_number", lambda title, salt, keys: number(title, salt, keys) if salt else rk.F.length(title).cast("long"))
    pages = {"a": ["b", "c"], "b": ["c"], "c": ["a"]}
    ranks, _ = rk.until_converged(spark.createDataFrame(list(pages.items()), "title string, links array<string>"))
    assert {r["title"]: r["rank"] for r in ranks.collect()} == pytest.approx(fixed_point(pages), rel=1e-6)


def test_editors_from_summaries_added_in_two_parts(spark, sf001, out_dir):
    revisions = read_revisions(spark, sf001)
    add_editor_days(revisions.where("article_id % 2 = 0"), out_dir)
    add_editor_days(revisions.where("article_id % 3 != 0"), out_dir)
    add_editor_days(revisions.where("article_id % 6 = 3"), out_dir)
    periods = spark.createDataFrame(calendar_periods(2000, 2010), "first_day date, last_day date")
    got = {(r["first_day"], r["last_day"]): r["n_editors"] for r in editors_in_periods(spark, out_dir, periods).collect()}
    edits = {(r["editor"], r["ts"].date()) for r in valid_revisions(revisions).where("editor is not null").collect()}
    for (first, last), n in got.items():
        exact = len({e for e, day in edits if first <= day <= last})
        assert abs(n - exact) <= max(1, 0.05 * exact), (first, last, n, exact)
    assert len(got) == 11 * 13 + 1 and max(got.values()) > 100


def test_editor_job_answers_all_periods(spark, sf0001):
    rows = JOBS["editors_in_any_period"](spark, sf0001).collect()
    editors = {r["editor"] for r in pq.read_table(f"{sf0001}/revisions.parquet").to_pylist()} - {None}
    assert len(rows) == 131 and 0 < max(r["n_editors"] for r in rows) <= 1.05 * len(editors) + 1
