"""Cutting and typing dump and tab-separated records."""

from linkrank.jobs import JOBS
from tests.tables import data_folder

# Made-up dump text: leading and tripled newlines, an empty time, a short
# record, a bad id, an empty title and a repeated record without a separator.
DUMP = (
    "\nREVISION 1 10 A 2001-06-01T00:00:00Z ed 1\nC\nI\nMAIN B\nTALK\n\n\n"
    "REVISION 2 20 B  ed 1\nC\nI\nMAIN A\n\n"
    "REVISION 3 30 C 2001-06-01T00:00:00Z ed 1\nC\n\n"
    "REVISION x 40 D 2001-06-01T00:00:00Z ed 1\nC\nI\nMAIN A\n\n"
    "REVISION 5 50  2001-06-01T00:00:00Z ed 1\nC\nI\nMAIN A\n\n"
    "REVISION 1 10 A 2001-06-01T00:00:00Z ed 1\nC\nI\nMAIN B\nTALK"
)


def test_dump_parse_rejects_and_stats(spark, out_dir):
    folder = data_folder(spark, dump_chunks=[(7, "p/a.txt", DUMP)])
    parsed = JOBS["parse_dump_records"](spark, folder).collect()
    assert sorted((r["rev_id"], r["ts"] is None) for r in parsed) == [(10, False), (10, False), (20, True)]
    rejects = sorted((r["reason"], r["record"].split("\n")[0]) for r in JOBS["dump_record_rejects"](spark, folder).collect())
    assert [r[0] for r in rejects] == ["bad_id", "bad_ts", "no_title", "short"]
    stats = JOBS["dump_record_stats"](spark, folder).first()
    assert (stats["n_chunks"], stats["n_records"]) == (1, 6)
    hist = {r["key"]: r["n"] for r in JOBS["dump_tag_histogram"](spark, folder).collect()}
    assert hist["REVISION"] == 6 and stats["n_lines"] == sum(hist.values())
    table = JOBS["dump_ingest"](spark, folder, out_dir).collect()
    assert [(r["rev_id"], r["title"]) for r in table] == [(10, "A")]


def test_tagged_records(spark, out_dir):
    body = "REVISION 1\nMAIN a\t\t\tREVISION 2\nMAIN\t\t\t"
    folder = data_folder(spark, tagged_blobs=[(1, body)])
    counts = {r["key"]: (r["n"], r["bucket"]) for r in JOBS["line_key_count_job"](spark, folder, 4, out_dir).collect()}
    assert counts == {"REVISION": (2, 1), "MAIN": (2, 0)}
    stats = JOBS["tagged_record_stats"](spark, folder).first()
    assert (stats["n_records"], stats["n_lines"], stats["n_bytes"]) == (2, 4, 32)
    keys = sorted(tuple(r) for r in JOBS["line_keys"](spark, folder).collect())
    assert keys == [(1, 1, 1, "REVISION"), (1, 1, 2, "MAIN"), (1, 2, 1, "REVISION"), (1, 2, 2, "MAIN")]


def test_every_record_is_parsed_or_rejected(spark, sf001):
    stats = JOBS["dump_record_stats"](spark, sf001).first()
    parsed = JOBS["parse_dump_records"](spark, sf001)
    valid = parsed.where("ts IS NOT NULL").count()
    rejected = JOBS["dump_record_rejects"](spark, sf001).count()
    assert valid + rejected == stats["n_records"]


def test_keys_with_tabs_survive_the_bucket_files(spark, out_dir):
    body = "REVISION 1\nMAIN\ta b\nMAIN\ta b\n TALK\t\t\tREVISION 2\nMAIN"
    folder = data_folder(spark, tagged_blobs=[(1, body)])
    got = {r["key"]: (r["n"], r["bucket"]) for r in JOBS["line_key_count_job"](spark, folder, 4, out_dir).collect()}
    assert got == {"REVISION": (2, 1), "MAIN\ta": (2, 0), "MAIN": (1, 0), "": (1, 3)}
