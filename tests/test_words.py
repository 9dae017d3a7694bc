"""Word counting: tokenising rules, patterns, case folding, totals and sketches."""

import collections
import os
import re

import pyarrow.parquet as pq
import pytest

from linkrank.jobs import JOBS
from tests.tables import data_folder

# Made-up text lines: mixed case, punctuation, Greek, dotted I, vertical tab,
# no-break space and a trailing CR.
LINES = [
    (1, 10, 1, "The cat, the hat."),
    (2, 10, 2, ""),
    (3, 11, 1, "THE  cat\tsat"),
    (4, 11, 2, None),
    (5, 12, 1, "ΟΔΟΣ İstanbul straße\x0bx y\xa0z\r\n"),
]
PATTERNS = [(1, r"\."), (2, ","), (3, r"\."), (4, "[0-9]+")]


@pytest.fixture(scope="module")
def small(spark):
    return data_folder(spark, text_lines=LINES, skip_patterns=PATTERNS)


def counts(df):
    return {r["word"]: r["n"] for r in df.collect()}


def test_word_count_keeps_case_and_punctuation(spark, small, out_dir):
    got = counts(JOBS["word_count_job"](spark, small, out_dir))
    assert got == {"The": 1, "cat,": 1, "the": 1, "hat.": 1, "THE": 1, "cat": 1, "sat": 1,
                   "ΟΔΟΣ": 1, "İstanbul": 1, "straße\x0bx": 1, "y\xa0z": 1}
    lines = [p for p in os.listdir(out_dir) if p.startswith("part-")]
    text = "".join(open(os.path.join(out_dir, p), encoding="utf-8", newline="").read() for p in sorted(lines))
    written = text.split("\n")[:-1]
    words = [ln.rsplit("\t", 1)[0] for ln in written]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))


def test_ignore_case_uses_full_unicode_lowering(spark, small):
    got = counts(JOBS["word_count_ignore_case"](spark, small))
    assert got["the"] == 3 and got["cat"] == 1 and got["cat,"] == 1
    assert got["οδος"] == 1 and got["i̇stanbul"] == 1 and got["straße\x0bx"] == 1


def test_patterns_apply_in_order_once(spark, small):
    assert counts(JOBS["word_count_with_patterns"](spark, small)) == {
        "The": 1, "cat": 2, "the": 1, "hat": 1, "THE": 1, "sat": 1,
        "ΟΔΟΣ": 1, "İstanbul": 1, "straße\x0bx": 1, "y\xa0z": 1}
    lines = {r["line_id"]: r["text"] for r in JOBS["lines_without_patterns"](spark, small).collect()}
    assert lines[1] == "The cat the hat" and lines[3] == "THE  cat\tsat" and lines[4] is None


def test_filtered_job_lowercases_then_strips(spark, small, out_dir):
    got = counts(JOBS["word_count_filtered_job"](spark, small, out_dir))
    assert got["the"] == 3 and got["cat"] == 2 and got["hat"] == 1
    total = pq.read_table(os.path.join(out_dir, "totals")).to_pydict()["n_words"][0]
    assert total == sum(got.values())


def test_totals_tokens_and_running_total(spark, small):
    t = JOBS["total_words"](spark, small).first()
    assert (t["n_words"], t["n_lines"], t["n_empty"]) == (11, 5, 2)
    run = sorted(JOBS["running_word_total"](spark, small).collect())
    assert [(r["n_words"], r["running_words"]) for r in run] == [(4, 4), (0, 4), (3, 7), (0, 7), (4, 11)]
    toks = sorted((r["line_id"], r["pos"], r["word"]) for r in JOBS["tokens"](spark, small).collect())
    assert toks[:4] == [(1, 1, "The"), (1, 2, "cat,"), (1, 3, "the"), (1, 4, "hat.")]


def test_buckets_and_shards(spark, out_dir):
    rows = [(i, 1, i, w) for i, w in enumerate(["Mango apple nut yak zoo 42 école", " Zebra"], start=1)]
    folder = data_folder(spark, text_lines=rows)
    got = {r["word"]: r["bucket"] for r in JOBS["alpha_bucket_word_counts"](spark, folder, 4, out_dir).collect()}
    assert got == {"Mango": 0, "apple": 0, "nut": 1, "yak": 1, "zoo": 2, "Zebra": 2, "42": 3, "école": 3}
    for b in os.listdir(out_dir):
        if b.startswith("bucket="):
            words = [ln.split("\t")[0] for p in sorted(os.listdir(os.path.join(out_dir, b))) if p.startswith("part-")
                     for ln in open(os.path.join(out_dir, b, p), encoding="utf-8", newline="").read().split("\n")[:-1]]
            assert words == sorted(words, key=lambda w: w.encode("utf-8"))


def test_sharded_job_layout(spark, sf0001, out_dir):
    rows = JOBS["word_count_sharded_job"](spark, sf0001, 4, out_dir).collect()
    plain = counts(JOBS["word_count_per_page"](spark, sf0001).groupBy("word").sum("n").withColumnRenamed("sum(n)", "n"))
    assert {r["word"]: r["n"] for r in rows} == plain
    assert {r["shard"] for r in rows} <= {0, 1, 2, 3}
    again = {r["word"]: r["shard"] for r in JOBS["word_count_sharded_job"](spark, sf0001, 4, out_dir + "2").collect()}
    assert again == {r["word"]: r["shard"] for r in rows}


def test_word_counts_sum_to_total(spark, sf0001):
    total = JOBS["total_words"](spark, sf0001).first()["n_words"]
    assert sum(counts(JOBS["word_count_ignore_case"](spark, sf0001)).values()) == total
    assert sum(r["n"] for r in JOBS["word_count_per_page"](spark, sf0001).collect()) == total


def test_case_folding_matches_python(spark, sf001):
    text = pq.read_table(os.path.join(sf001, "text_lines.parquet")).column("text").to_pylist()
    expected = collections.Counter(w for t in text if t for w in re.findall(r"[^ \t\n\r\f]+", t.lower()))
    assert counts(JOBS["word_count_ignore_case"](spark, sf001)) == dict(expected)


def test_approximate_words(spark, sf001):
    exact = counts(JOBS["word_count_per_page"](spark, sf001).groupBy("word").sum("n").withColumnRenamed("sum(n)", "n"))
    n_total = sum(exact.values())
    d = JOBS["approx_distinct_words"](spark, sf001).first()
    assert d["n_tokens"] == n_total
    assert abs(d["n_distinct"] - len(exact)) <= 0.05 * len(exact)
    k = 100
    top = {r["word"]: r["n_est"] for r in JOBS["approx_top_words"](spark, sf001, k).collect()}
    c_k = sorted(exact.values(), reverse=True)[k - 1]
    assert len(top) <= k
    for w, est in top.items():
        assert abs(est - exact[w]) <= 0.001 * n_total
        assert exact[w] >= c_k - 0.002 * n_total
    for w, c in exact.items():
        if c > c_k + 0.002 * n_total:
            assert w in top


def test_top_words_per_page_ties(spark):
    rows = [(1, 5, 1, "b a c b a d"), (2, 6, 1, "z")]
    folder = data_folder(spark, text_lines=rows)
    got = sorted(tuple(r) for r in JOBS["top_words_per_page"](spark, folder, 2).collect())
    assert got == [(5, 1, "a", 2), (5, 2, "b", 2), (6, 1, "z", 1)]
