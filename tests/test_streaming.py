"""Streaming jobs: many batches, a stop and restart, and the batch result at the end."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from linkrank.jobs import JOBS
from linkrank.sources import files
from linkrank.streaming import jobs as sj
from tests.oracle import compare, run_sql


def split_table(src: str, order: str, parts: int) -> list[str]:
    """Write a table as ``parts`` files in ``order`` order; returns their paths."""
    table = pq.read_table(src).sort_by(order)
    folder = tempfile.mkdtemp(prefix="linkrank-stream-parts-")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def staged(paths, upto):
    """A source folder holding the first ``upto`` parts (links, so nothing is copied)."""
    folder = staged.folder = getattr(staged, "folder", None) or tempfile.mkdtemp(prefix="linkrank-stream-src-")
    for p in paths[:upto]:
        target = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(target):
            os.symlink(p, target)
    return folder


@pytest.fixture()
def revision_parts(sf0001):
    staged.folder = None
    return split_table(os.path.join(sf0001, "revisions.parquet"), "ingested_at", 4)


def test_snapshot_upsert_restarts(spark, sf0001, revision_parts):
    work = tempfile.mkdtemp(prefix="linkrank-stream-")
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    sj.snapshot_upsert_stream(spark, staged(revision_parts, 2), table, ckpt)
    first = sj.snapshot_upsert_stream(spark, staged(revision_parts, 4), table, ckpt).collect()
    again = sj.snapshot_upsert_stream(spark, staged(revision_parts, 4), table, ckpt).collect()
    expected = JOBS["latest_revision_as_of"](spark, sf0001, "2099-01-01T00:00:00Z").collect()
    def key(rows):
        return sorted(tuple(r) for r in rows)

    assert key(first) == key(expected) == key(again)


def test_daily_counts_count_copies_once(spark, sf0001, revision_parts):
    work = tempfile.mkdtemp(prefix="linkrank-stream-")
    sj.daily_edit_counts_stream(spark, staged(revision_parts, 1), work + "/t", work + "/c")
    got = sj.daily_edit_counts_stream(spark, staged(revision_parts, 4), work + "/t", work + "/c").collect()
    valid = JOBS["revisions_as_of"](spark, sf0001, "2099-01-01T00:00:00Z").collect()
    expected = {}
    for r in valid:
        day = r["ts"].date()
        n, arts = expected.get(day, (0, set()))
        expected[day] = (n + 1, arts | {r["article_id"]})
    assert {r["day"]: (r["n_revisions"], r["n_articles"]) for r in got} == {
        d: (n, len(a)) for d, (n, a) in expected.items()
    }


def test_word_count_stream_restarts(spark, sf0001):
    staged.folder = None
    parts = split_table(os.path.join(sf0001, "text_lines.parquet"), "line_id", 3)
    work = tempfile.mkdtemp(prefix="linkrank-stream-")
    sj.word_count_stream(spark, staged(parts, 1), work + "/t", work + "/c")
    got = {r["word"]: r["n"] for r in sj.word_count_stream(spark, staged(parts, 3), work + "/t", work + "/c").collect()}
    expected = {r["word"]: r["n"] for r in JOBS["word_count_job"](spark, sf0001, work + "/plain").collect()}
    assert got == expected


def test_live_ranks_end_at_full_history(spark, sf0001, revision_parts):
    work = tempfile.mkdtemp(prefix="linkrank-stream-")
    sj.live_pagerank_stream(spark, staged(revision_parts, 3), work + "/t", work + "/c")
    got = {r["title"]: r["rank"] for r in sj.live_pagerank_stream(spark, staged(revision_parts, 4), work + "/t", work + "/c").collect()}
    expected = {r["title"]: r["rank"] for r in JOBS["pagerank_as_of"](spark, sf0001, "2099-01-01T00:00:00Z", 5).collect()}
    assert got.keys() == expected.keys()
    for t, v in expected.items():
        assert got[t] == pytest.approx(v, rel=1e-12)


def test_bursts_join_late_edits_and_survive_a_stop(spark, sf0001, revision_parts, monkeypatch):
    work = tempfile.mkdtemp(prefix="linkrank-stream-")
    sj.edit_bursts_stream(spark, staged(revision_parts, 2), work + "/t", work + "/c")
    with monkeypatch.context() as stopped:
        stopped.setattr(files, "publish_text", lambda *args: 1 / 0)  # as if the run were stopped before its tables change
        with pytest.raises(Exception):
            sj.edit_bursts_stream(spark, staged(revision_parts, 3), work + "/t", work + "/c")
    got = [tuple(r) for r in sj.edit_bursts_stream(spark, staged(revision_parts, 4), work + "/t", work + "/c").collect()]
    assert compare(got, run_sql("edit_bursts_stream", sf0001)) is None


@pytest.mark.parametrize(
    "job, table, order",
    [
        (sj.edit_bursts_stream, "revisions", "ingested_at"),
        (sj.live_pagerank_stream, "revisions", "ingested_at"),
        (sj.word_count_stream, "text_lines", "line_id"),
        (sj.snapshot_upsert_stream, "revisions", "ingested_at"),
        (sj.daily_edit_counts_stream, "revisions", "ingested_at"),
    ],
)
def test_waiting_files_are_one_batch(spark, sf0001, job, table, order):
    source = os.path.dirname(split_table(os.path.join(sf0001, f"{table}.parquet"), order, 3)[0])
    work = tempfile.mkdtemp(prefix="linkrank-stream-")

    def run(name, **limit):
        rows = job(spark, source, f"{work}/{name}", f"{work}/{name}-checkpoint", **limit).collect()
        batches = [n for n in os.listdir(f"{work}/{name}-checkpoint/commits") if n.isdigit()]
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), len(batches)

    together, n_together = run("together")
    by_file, n_by_file = run("by_file", files_per_batch=1)
    assert (n_together, n_by_file) == (1, 3)
    assert together == by_file
