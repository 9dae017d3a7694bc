"""Merged tables: revision upsert and moving a stored snapshot forward."""

import tempfile

import pyarrow.parquet as pq

from linkrank.jobs import JOBS
from linkrank.plans import table_jobs
from linkrank.sources.tables import read_revisions


def test_upsert_first_arrival_and_rerun(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="linkrank-upsert-")
    table = folder + "/revisions"
    revisions = read_revisions(spark, sf0001)
    table_jobs.upsert_revisions(spark, table, revisions)
    once = sorted(tuple(r) for r in table_jobs.read_revision_table(spark, table).collect())
    table_jobs.upsert_revisions(spark, table, revisions)
    twice = sorted(tuple(r) for r in table_jobs.read_revision_table(spark, table).collect())
    assert once == twice
    rows = pq.read_table(f"{sf0001}/revisions.parquet").to_pylist()
    by_rev = {}
    for r in sorted(rows, key=lambda r: r["ingested_at"]):
        by_rev.setdefault(r["rev_id"], []).append(r)
    assert len(once) == len(by_rev)
    for rec in once:
        rev_id, first_ingested, n = rec[0], rec[7], rec[8]
        assert first_ingested == by_rev[rev_id][0]["ingested_at"]
        assert n == len(by_rev[rev_id])
        assert rec[3] == by_rev[rev_id][0]["ts_text"]


def test_upsert_in_two_deliveries(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="linkrank-upsert-")
    table = folder + "/revisions"
    revisions = read_revisions(spark, sf0001)
    cut = revisions.approxQuantile("rev_id", [0.5], 0.0)[0]
    table_jobs.upsert_revisions(spark, table, revisions.where(f"rev_id <= {cut}"))
    table_jobs.upsert_revisions(spark, table, revisions.where(f"rev_id > {cut}"))
    table_jobs.upsert_revisions(spark, table, revisions)
    got = sorted(tuple(r) for r in table_jobs.read_revision_table(spark, table).collect())
    full = sorted(tuple(r) for r in JOBS["revisions_upsert"](spark, sf0001).collect())
    assert got == full


def test_incremental_merge_equals_snapshot(spark, odd_dir):
    got = {r["title"]: (r["article_id"], list(r["links"])) for r in JOBS["incremental_snapshot_merge"](spark, odd_dir).collect()}
    ref = {r["title"]: (r["article_id"], list(r["links"])) for r in JOBS["link_snapshot"](spark, odd_dir, "2009-01-01T00:00:00Z").collect()}
    assert got == ref


def test_upsert_by_arrival_batches(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="linkrank-upsert-")
    table = folder + "/revisions"
    revisions = read_revisions(spark, odd_dir)
    times = sorted(pq.read_table(f"{odd_dir}/revisions.parquet").column("ingested_at").to_pylist())
    cut = times[len(times) // 2]
    table_jobs.upsert_revisions(spark, table, revisions.where(revisions.ingested_at <= cut))
    table_jobs.upsert_revisions(spark, table, revisions.where(revisions.ingested_at > cut))
    table_jobs.upsert_revisions(spark, table, revisions)
    got = sorted(tuple(r) for r in table_jobs.read_revision_table(spark, table).collect())
    full = sorted(tuple(r) for r in JOBS["revisions_upsert"](spark, odd_dir).collect())
    assert got == full
