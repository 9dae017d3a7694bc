"""Distances, related pages and the search index, compared with plain computations on made-up pages."""

import collections
import os
import random

import pyarrow.parquet as pq
import pytest

from linkrank.jobs import JOBS
from linkrank.operators import communities, round_trips
from linkrank.operators.communities import link_communities
from linkrank.operators.distances import click_distances
from linkrank.operators.related import related_pages
from linkrank.plans.graph_queries import link_snapshot
from linkrank.plans.text_queries import ranked_search_index
from tests.oracle import compare, run_sql

PAGES = "title string, links array<string>"


def plain_distances(pages, start):
    links, found = dict(pages), {start: 0}
    queue = collections.deque([start])
    while queue:
        page = queue.popleft()
        for title in links.get(page, []):
            if title not in found:
                found[title] = found[page] + 1
                queue.append(title)
    titles = set(links) | {t for ts in links.values() for t in ts}
    return {t: found.get(t) for t in titles}


def graph_with_chain():
    rng = random.Random(2)
    pages = [(f"p{i}", sorted({f"p{rng.randrange(70)}" for _ in range(rng.randrange(4))} - {f"p{i}"})) for i in range(60)]
    chain = [(f"c{i}", [f"c{i + 1}"]) for i in range(1000)]
    ring = [(f"r{i}", [f"r{(i + 1) % 5}"]) for i in range(5)]
    return pages + chain + ring + [("c1000", ["p3", "end"]), ("start", ["p1", "c0", "p2"]), ("alone", [])]


@pytest.mark.parametrize("start", ["start", "r2", "missing"])
def test_distances_match_a_plain_search(spark, start):
    pages = graph_with_chain()
    got = {r["title"]: r["clicks"] for r in click_distances(spark.createDataFrame(pages, PAGES), start).collect()}
    assert got == plain_distances(pages, start)


def test_long_lists_are_compared_through_classes(spark, sf001):
    pages = link_snapshot(spark, sf001, "2009-01-01T00:00:00Z")
    expected = run_sql("related_pages", sf001)
    for many_links in (0, 6):
        assert compare([tuple(r) for r in related_pages(pages, many_links=many_links).collect()], expected) is None


def test_search_index_lies_in_rank_order(spark, sf0001, out_dir):
    rows = ranked_search_index(spark, sf0001, out_dir=out_dir).collect()
    ranks = {r["title"]: r["rank"] for r in JOBS["pagerank_as_of"](spark, sf0001, "2009-01-01T00:00:00Z").collect()}
    articles = {r["article_id"]: r["title"] for r in link_snapshot(spark, sf0001, "2009-01-01T00:00:00Z").collect()}
    counts = collections.Counter()
    lines = JOBS["lines_without_patterns"]
    text = {r["line_id"]: r["article_id"] for r in pq.read_table(f"{sf0001}/text_lines.parquet").to_pylist()}
    # Patterns of the test tables match lower-cased text as they match the text itself.
    for r in lines(spark, sf0001).collect():
        if text[r["line_id"]] in articles:
            counts.update((w, articles[text[r["line_id"]]]) for w in (r["text"] or "").lower().replace("\t", " ").replace("\n", " ").replace("\r", " ").replace("\f", " ").split(" ") if w)
    got = {(r["word"], r["title"]): r["n"] for r in rows}
    assert len(got) == len(rows) and got == counts
    assert all(r["rank"] == pytest.approx(ranks[r["title"]], rel=1e-12) for r in rows)
    stored = []
    for name in sorted(n for n in os.listdir(f"{out_dir}/index") if n.endswith(".parquet")):
        stored += pq.read_table(f"{out_dir}/index/{name}").to_pylist()
    order = [(r["word"].encode(), -r["rank"], r["title"].encode()) for r in stored]
    assert order == sorted(order)


def test_planted_communities_are_found(spark):
    rng = random.Random(4)
    links = set()
    for group in range(4):
        for i in range(12):
            links |= {(f"g{group}-{i:02d}", f"g{group}-{j:02d}") for j in rng.sample(range(12), 5) if i != j}
    links |= {(f"g{g}-00", f"g{(g + 1) % 4}-03") for g in range(4)} | {("pair-a", "pair-b"), ("pair-b", "pair-a")}
    titles = sorted({t for pair in links for t in pair} | {"alone"})
    found, quality = link_communities(spark.createDataFrame(sorted(links), "src string, dst string"), spark.createDataFrame([(t,) for t in titles], "title string"))
    got = {r["title"]: r["community"] for r in found.collect()}
    assert got == {t: t if t == "alone" else "pair-a" if t.startswith("pair") else f"{t[:3]}00" for t in titles}
    pairs = {tuple(sorted(p)) for p in links}
    ends = collections.Counter(got[t] for pair in pairs for t in pair)
    inside = sum(got[a] == got[b] for a, b in pairs)
    assert quality == pytest.approx(inside / len(pairs) - sum((n / 2 / len(pairs)) ** 2 for n in ends.values()))
    none, quality = link_communities(spark.createDataFrame([], "src string, dst string"), spark.createDataFrame([("a",)], "title string"))
    assert [tuple(r) for r in none.collect()] == [("a", "a")] and quality == 0


def broadcasts(monkeypatch, module) -> list[str]:
    """The plans with a broadcast among the tables that a module stores from now on."""
    found, store = [], module.write_stage

    def seen(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        found.extend([plan] if "Broadcast" in plan else [])
        return store(df)

    monkeypatch.setattr(module, "write_stage", seen)
    return found


def test_round_trips_send_no_table_through_the_driver(spark, monkeypatch):
    found = broadcasts(monkeypatch, round_trips)
    links = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "b"), ("c", "d"), ("d", "e"), ("e", "d"), ("e", "f")], "src string, dst string")
    titles = spark.createDataFrame([(t,) for t in "abcdefg"], "title string")
    got = {tuple(r) for r in round_trips.round_trip_parts(links, titles).collect()}
    assert got == {("a", "a", 1), ("b", "b", 2), ("c", "b", 2), ("d", "d", 2), ("e", "d", 2), ("f", "f", 1), ("g", "g", 1)}
    assert not found


def test_communities_send_no_table_through_the_driver(spark, monkeypatch):
    found = broadcasts(monkeypatch, communities)
    links = spark.createDataFrame([("a", "b"), ("c", "d")], "src string, dst string")
    nodes = spark.createDataFrame([(t, 1.0, 0.0) for t in "abcd"], "node string, degree double, inner double")
    groups, q = communities.settled(nodes, communities.neighbours(links), 4.0)
    group = {r["node"]: r["group"] for r in groups.collect()}
    assert group["a"] == group["b"] != group["c"] == group["d"] and q == pytest.approx(0.5)
    assert not found
