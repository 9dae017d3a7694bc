"""The two command lines, driven in-process."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from linkrank import __main__ as job_cli
from linkrank import files_cli


def test_job_command_writes_parquet(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="linkrank-cli-"), "ranks")
    assert job_cli.main(["pagerank_as_of", "--data", sf0001, "--set", "as_of=2009-01-01T00:00:00Z",
                         "--set", "rounds=2", "--out", out]) == 0
    table = pq.read_table(out)
    assert table.column_names == ["title", "rank"] and table.num_rows > 0


def test_file_command_ranks_a_dump(spark):
    folder = tempfile.mkdtemp(prefix="linkrank-cli-")
    with open(os.path.join(folder, "dump.txt"), "w", encoding="utf-8") as f:
        f.write("REVISION 1 10 A 2001-06-01T00:00:00Z ed 1\nC\nI\nMAIN B C\n\n"
                "REVISION 2 20 B 2001-07-01T00:00:00Z ed 1\nC\nI\nMAIN A\n\n")
    out = os.path.join(folder, "out")
    assert files_cli.main(["pagerank", os.path.join(folder, "dump.txt"), out, "3", "2002-01-01T00:00:00Z"]) == 0
    lines = "".join(open(os.path.join(out, "ranks", p)).read() for p in os.listdir(os.path.join(out, "ranks"))
                    if p.startswith("part-"))
    ranks = {t: float(v) for t, v in (ln.split("\t") for ln in lines.split("\n") if ln)}
    assert ranks["A"] == pytest.approx(0.63875) and ranks["B"] == pytest.approx(0.42146875)
