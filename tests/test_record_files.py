"""Records of files are the same wherever Spark divides the files.  The texts are made up."""

import gzip
import os
import random

import pytest

from linkrank.plans.dump_jobs import record_files_load
from linkrank.sources.record_files import read_record_files
from tests.oracle import compare, run_sql


def plain(text, sep):
    """Cut from the start of the text, without overlap."""
    records = text.split(sep)
    if sep[0] == "\n":
        records = [r.lstrip("\n") for r in records]
    return [r for r in records if r]


@pytest.mark.parametrize("sep", ["\n\n", "\t\t\t"])
@pytest.mark.parametrize("size", ["1", "3", "100000"])
def test_records_do_not_depend_on_the_pieces(spark, tmp_path, sep, size):
    rng = random.Random(int(size))
    texts = ["", sep, sep * 3, sep[0], "a", f"a{sep[0]}", f"{sep[0]}a", f"a{sep}", f"a{sep}{sep[0]}b", f"a{sep}a{sep}a{sep}", "﻿a", f"﻿{sep}b{sep}"]
    texts += ["".join(rng.choice(["a", "é\r", "\t", "\n", sep[0], sep[0], sep]) for _ in range(rng.randrange(1, 12))) for _ in range(8)]
    texts += ["long " * 4 + sep + "x" * 20]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.txt").write_bytes(text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        rows = read_record_files(spark, str(tmp_path), sep).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    got = sorted((int(os.path.basename(r["file"]).split(".")[0]), r["record"]) for r in rows)
    assert got == sorted((i, r) for i, text in enumerate(texts) for r in plain(text, sep))


def test_compressed_files_and_bad_separators(spark, tmp_path):
    (tmp_path / "a.txt.gz").write_bytes(gzip.compress(b"one\n1\n\ntwo\n"))
    assert sorted(r["record"] for r in read_record_files(spark, str(tmp_path), "\n\n").collect()) == ["one\n1", "two"]
    with pytest.raises(ValueError):
        read_record_files(spark, str(tmp_path), "\r\n")


def test_load_in_small_pieces(spark, sf0001, out_dir):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = [tuple(r) for r in record_files_load(spark, sf0001, out_dir).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert compare(got, run_sql("record_files_load", sf0001)) is None
