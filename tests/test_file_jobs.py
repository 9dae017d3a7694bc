"""The jobs over plain text files."""

import os
import tempfile

import pytest

from linkrank.plans import file_jobs
from tests.tables import HISTORY, dump_text


def folder_with(files: dict) -> str:
    folder = tempfile.mkdtemp(prefix="linkrank-files-")
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return folder


def test_pagerank_over_dump_files_and_restart(spark, out_dir):
    src = folder_with({"a.txt": dump_text(HISTORY[:4]), "b.txt": dump_text(HISTORY[4:])})
    got = {r["title"]: r["rank"] for r in file_jobs.pagerank_dump_files(spark, src, out_dir, 5, "2009-01-01T00:00:00Z").collect()}
    assert got["D"] == pytest.approx(0.540309375, abs=1e-12) and got["A"] == pytest.approx(0.4591875, abs=1e-12)
    assert sorted(os.listdir(os.path.join(out_dir, "state"))) == [f"round={k:05d}" for k in range(1, 5)]
    with pytest.raises(FileExistsError):
        file_jobs.pagerank_dump_files(spark, src, out_dir, 5, "2009-01-01T00:00:00Z")


def test_pagerank_resumes_from_last_round(spark, out_dir):
    src = folder_with({"a.txt": dump_text(HISTORY)})
    file_jobs.pagerank_dump_files(spark, src, out_dir, 3, "2007-01-01T00:00:00Z")
    # A longer run into a fresh folder seeded with the rounds of a stopped run.
    again = out_dir + "-more"
    os.makedirs(os.path.join(again, "state"))
    for name in os.listdir(os.path.join(out_dir, "state")):
        os.symlink(os.path.join(out_dir, "state", name), os.path.join(again, "state", name))
    got = {r["title"]: r["rank"] for r in file_jobs.pagerank_dump_files(spark, src, again, 5, "2007-01-01T00:00:00Z").collect()}
    assert got["A"] == pytest.approx(0.7910055859375, abs=1e-12)
    assert sorted(n for n in os.listdir(os.path.join(again, "state"))) == [f"round={k:05d}" for k in range(1, 5)]


def test_word_count_files_with_skip_and_icase(spark, out_dir):
    src = folder_with({"t.txt": "The cat, the hat.\n\nTHE  cat\tsat\n"})
    skip = folder_with({"skip.txt": "\\.\n,\n"})
    got = {r["word"]: r["n"] for r in file_jobs.word_count_files(spark, src, out_dir, [skip], True).collect()}
    assert got == {"the": 3, "cat": 2, "hat": 1, "sat": 1}


def test_line_keys_over_record_files(spark, out_dir):
    src = folder_with({"r.txt": "REVISION 1\nMAIN a\t\t\tREVISION 2\nMAIN\t\t\t"})
    got = {r["key"]: r["n"] for r in file_jobs.line_key_count_files(spark, src, out_dir).collect()}
    assert got == {"REVISION": 2, "MAIN": 2}
    buckets = sorted(n for n in os.listdir(os.path.join(out_dir, "counts")) if n.startswith("bucket="))
    assert buckets == ["bucket=0", "bucket=1"]


def test_pagerank_over_split_files_with_irregular_separators(spark, out_dir):
    text = dump_text(HISTORY).replace("\n\nREVISION 3", "\n\n\nREVISION 3")
    src = folder_with({"a.txt": text})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    try:
        got = {r["title"]: r["rank"] for r in file_jobs.pagerank_dump_files(spark, src, out_dir, 5, "2009-01-01T00:00:00Z").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got["D"] == pytest.approx(0.540309375, abs=1e-12) and got["B"] == pytest.approx(0.15)
