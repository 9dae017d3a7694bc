"""Table-level operators used on their own, and the text-file readers."""

import os
import tempfile

import pytest

from linkrank.operators import rank as rk
from linkrank.operators import revisions as rv
from linkrank.operators import snapshot as snap
from linkrank.operators import text as tx
from linkrank.sources import rank_state, text_files
from tests.tables import HISTORY, dump_text


def write_file(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="linkrank-files-")
    with open(os.path.join(folder, "part-0.txt"), "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return folder


def test_records_from_files_under_small_splits(spark):
    text = dump_text(HISTORY)
    path = write_file(text)
    expected = sorted(r for r in text.split("\n\n") if r)
    for size in ["64", "150", "1000", "1000000"]:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            got = sorted(r["text"] for r in text_files.read_records(spark, path).collect())
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert got == expected, size


def test_irregular_separators(spark):
    path = write_file("REVISION 1\nA\n\n\nREVISION 2\nB\n\nREVISION 3\nC")
    got = sorted(r["text"] for r in text_files.read_records(spark, path).collect())
    assert got == ["REVISION 1\nA", "REVISION 2\nB", "REVISION 3\nC"]


def test_file_pipeline_to_ranks(spark):
    path = write_file(dump_text(HISTORY))
    revisions = rv.parse_revisions(text_files.read_records(spark, path))
    valid = rv.drop_invalid_timestamps(revisions).where("ts <= TIMESTAMP_NTZ '2009-01-01 00:00:00'")
    latest = rv.latest_revision(valid)
    pages = rv.drop_self_links(rv.dedupe_links(rv.extract_links(latest)))
    ranks = {r["title"]: r["rank"] for r in rk.pagerank(pages.select("title", "links"), 5).collect()}
    assert ranks["D"] == pytest.approx(0.540309375, abs=1e-12)
    assert sorted(r["title"] for r in snap.vertices(pages).collect()) == ["A", "B", "C", "D", "F", "X"]


def test_damped_sum_and_attach_links(spark):
    pages = spark.createDataFrame([("A", ["B", "C"]), ("B", [])], "title string, links array<string>")
    contribs = pages.select("title", "links").selectExpr("explode(links) AS dst", "0.5D AS share")
    verts = snap.vertices(pages)
    ranks = {r["title"]: r["rank"] for r in rk.damped_sum(verts, contribs).collect()}
    assert ranks == {"A": 0.15, "B": pytest.approx(0.575), "C": pytest.approx(0.575)}
    state = {r["title"]: r["links"] for r in rk.attach_links(rk.damped_sum(verts, contribs), pages).collect()}
    assert state == {"A": ["B", "C"], "B": [], "C": None}


def test_text_operators(spark):
    lines = spark.createDataFrame([("The cat, the hat.",), ("",), ("THE  cat\tsat",)], "text string")
    assert tx.total_words(lines).first()["n_words"] == 7
    got = {r["word"]: r["n"] for r in tx.word_count_filtered(lines, True, [r"\.", ","]).collect()}
    assert got == {"the": 3, "cat": 2, "hat": 1, "sat": 1}
    recs = spark.createDataFrame([("REVISION 1\nMAIN a",), (" x\nMAIN",)], "text string")
    assert {r["key"]: r["n"] for r in tx.line_key_count(recs).collect()} == {"REVISION": 1, "MAIN": 2, "": 1}
    s = tx.record_stats(recs).first()
    assert (s["n_records"], s["n_lines"], s["n_bytes"]) == (2, 4, 24)


def test_rank_state_round_trip(spark):
    state = spark.createDataFrame(
        [("A", 1.0, ["B", 'q"--!--r']), ("B", 0.30000000000000004, []), ("X", 4e-05, None)],
        "title string, rank double, links array<string>",
    )
    for as_text in (False, True):
        path = os.path.join(tempfile.mkdtemp(prefix="linkrank-state-"), "s")
        rank_state.write_rank_state(state, path, as_text=as_text)
        back = sorted(tuple(r) for r in rank_state.read_rank_state(spark, path, as_text=as_text).collect())
        assert back == sorted(tuple(r) for r in state.collect())


def test_time_ordered_revisions_read_back(spark, sf0001):
    from linkrank.sources.tables import read_revisions, write_revisions

    folder = tempfile.mkdtemp(prefix="linkrank-revs-")
    write_revisions(read_revisions(spark, sf0001), os.path.join(folder, "revisions.parquet"))
    again = sorted(tuple(r) for r in read_revisions(spark, folder).collect())
    assert again == sorted(tuple(r) for r in read_revisions(spark, sf0001).collect())
    texts = [r["ts_text"] for r in spark.read.parquet(os.path.join(folder, "revisions.parquet")).collect()]
    assert len(texts) == len(again)
