"""Queries without reference SQL, checked against direct computations."""

import collections
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from linkrank.jobs import JOBS
from linkrank.operators import rank as rk
from linkrank.operators import snapshot as snap
from linkrank.sources.tables import read_revisions


def test_rank_percentiles_sit_at_their_positions(spark, sf001):
    ranks = sorted(r["rank"] for r in JOBS["pagerank_as_of"](spark, sf001, "2009-01-01T00:00:00Z", 5).collect())
    n = len(ranks)
    got = {r["p"]: r["rank"] for r in JOBS["approx_rank_percentiles"](spark, sf001).collect()}
    assert set(got) == {0.5, 0.9, 0.99, 0.999}
    for p, value in got.items():
        lo = min(max(math.ceil((p - 0.001) * n), 1), n)
        hi = min(max(math.ceil((p + 0.001) * n), 1), n)
        assert ranks[lo - 1] * (1 - 1e-9) <= value <= ranks[hi - 1] * (1 + 1e-9), p


def test_filtered_word_count_matches_python(spark, sf001, out_dir):
    text = pq.read_table(os.path.join(sf001, "text_lines.parquet")).column("text").to_pylist()
    pats = pq.read_table(os.path.join(sf001, "skip_patterns.parquet")).to_pylist()
    ordered = []
    for row in sorted(pats, key=lambda r: r["pattern_id"]):
        if row["pattern"] not in ordered:
            ordered.append(row["pattern"])
    expected = collections.Counter()
    for line in text:
        if line is None:
            continue
        s = line.lower()
        for p in ordered:
            s = re.sub(p, "", s)
        expected.update(re.findall(r"[^ \t\n\r\f]+", s))
    got = {r["word"]: r["n"] for r in JOBS["word_count_filtered_job"](spark, sf001, out_dir).collect()}
    assert got == dict(expected)


def test_converged_ranks_match_a_long_fixed_run(spark, sf0001):
    got = JOBS["pagerank_until_converged"](spark, sf0001).collect()
    rounds = got[0]["rounds"]
    assert all(r["rounds"] == rounds for r in got) and rounds <= 200
    pages = snap.link_snapshot(read_revisions(spark, sf0001), "2007-01-01T00:00:00Z")
    limit = {r["title"]: r["rank"] for r in rk.pagerank(pages, 120).collect()}
    for r in got:
        assert r["rank"] == pytest.approx(limit[r["title"]], rel=1e-6)
