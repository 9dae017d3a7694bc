"""The ranking engine against a direct Python computation on random graphs."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkrank.operators import rank as rk

TITLES = [f"t{i}" for i in range(12)] + ["", "é", 'q"--!--']


def brute_force(pages, rounds, init=None):
    targets = {t for links in pages.values() for t in links}
    rank = {v: 1.0 for v in set(pages) | targets}
    if init:
        rank.update({t: init[t] for t in init if t in rank})
    for _ in range(rounds):
        sums = dict.fromkeys(rank, 0.0)
        for src, links in pages.items():
            for dst in links:
                sums[dst] += rank[src] / len(links)
        rank = {v: 0.15 + 0.85 * s for v, s in sums.items()}
    return rank


graphs = st.dictionaries(
    st.sampled_from(TITLES[:10]),
    st.lists(st.sampled_from(TITLES), max_size=8).map(lambda xs: sorted(set(xs))),
    min_size=1,
    max_size=10,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(graph=graphs, rounds=st.integers(1, 4))
def test_engine_matches_direct_computation(spark, graph, rounds):
    pages = {t: [x for x in links if x != t] for t, links in graph.items()}
    df = spark.createDataFrame(list(pages.items()), "title string, links array<string>")
    got = {r["title"]: r["rank"] for r in rk.pagerank(df, rounds).collect()}
    expected = brute_force(pages, rounds)
    assert got.keys() == expected.keys()
    for t, v in expected.items():
        assert got[t] == pytest.approx(v, rel=1e-12)
        assert got[t] >= 0.15


def test_hub_pages_are_chunked(spark):
    hub = [f"x{i}" for i in range(50)]
    pages = {"hub": hub, "x0": ["hub"], "x1": ["hub", "x2"]}
    df = spark.createDataFrame(list(pages.items()), "title string, links array<string>")
    graph = rk.build_graph(df, chunk_links=7)
    chunks = graph.edges.where("src = 'hub'").select("chunk").distinct().count()
    state = rk.iterate(graph, 3)
    got = {r["title"]: r["rank"] for r in state.collect()}
    graph.release()
    assert chunks == 8
    expected = brute_force(pages, 3)
    for t, v in expected.items():
        assert got[t] == pytest.approx(v, rel=1e-12)


def test_partitioning_and_resume_do_not_matter(spark):
    pages = {f"p{i}": [f"p{(i * 7 + j) % 23}" for j in range(i % 5)] for i in range(23)}
    df = spark.createDataFrame(list(pages.items()), "title string, links array<string>")
    direct = {r["title"]: r["rank"] for r in rk.pagerank(df.repartition(5), 5).collect()}
    first = rk.pagerank(df.coalesce(1), 2).select("title", "rank")
    resumed = {r["title"]: r["rank"] for r in rk.pagerank(df, 3, init=first).collect()}
    for t, v in direct.items():
        assert resumed[t] == pytest.approx(v, rel=1e-12)
    assert direct == pytest.approx(brute_force(pages, 5), rel=1e-12)


ALPHABET = st.sampled_from(list("ab Σσς\tİi̇\n\r\x0b\x0c\xa0,.[]'") + ["  ", "\t\t"])


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(st.lists(ALPHABET, max_size=12).map("".join), min_size=1, max_size=6))
def test_tokens_and_lower_case_match_python(spark, lines):
    import re

    from pyspark.sql import functions as F

    from linkrank.functions.text import tokens

    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, text string")
    got = {r["i"]: (list(r["w"]), list(r["lw"])) for r in df.select(
        "i", tokens("text").alias("w"), tokens(F.lower("text")).alias("lw")).collect()}
    for i, t in enumerate(lines):
        assert got[i][0] == re.findall(r"[^ \t\n\r\f]+", t)
        assert got[i][1] == re.findall(r"[^ \t\n\r\f]+", t.lower())
