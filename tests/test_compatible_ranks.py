"""Ranks under the legacy rules, checked against a direct Python version."""

import datetime as dt
import re

import pytest

from linkrank.functions.timestamps import lenient_ts
from linkrank.jobs import JOBS
from tests.tables import data_folder

# Made-up dump records: a rolled-over date, trailing text after Z, a
# fraction (rejected), a shared title, a doubled separator, a link holding
# the state marker, a tie in time, a short record and a bad id.
RECORDS = [
    "REVISION 1 10 A 2006-02-30T00:00:00Z ed 1\nC\nI\nMAIN B  C\nT",
    "REVISION 2 20 B 2005-01-01T00:00:00Zjunk ed 1\nC\nI\nMAIN a--!--b C\tD",
    "REVISION 3 30 C 2005-01-01T00:00:00.000Z ed 1\nC\nI\nMAIN A",
    "REVISION 3 31 C 2004-01-01T00:00:00Z ed 1\nC\nI\nMAIN A B",
    "REVISION 4 40 T 2003-01-01T00:00:00Z ed 1\nC\nI\nMAIN A",
    "REVISION 5 50 T 2004-01-01T00:00:00Z ed 1\nC\nI\nMAIN B",
    "REVISION 6 60 E 2004-06-01T00:00:00Z ed 1\nC\nI\nMAIN A",
    "REVISION 6 61 F 2004-06-01T00:00:00Z ed 1\nC\nI\nMAIN B",
    "REVISION 7 70 G 2004-01-01T00:00:00Z ed 1\nC",
    "REVISION x 80 H 2004-01-01T00:00:00Z ed 1\nC\nI\nMAIN A",
]
CUTOFF = dt.datetime(2007, 1, 1)


def java_split(text, sep):
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def lenient(text):
    m = re.match(r"([0-9]+)-([0-9]+)-([0-9]+)T([0-9]+):([0-9]+):([0-9]+)Z", text)
    if not m:
        return None
    y, mo, d, h, mi, s = map(int, m.groups())
    base = dt.datetime(y + (mo - 1) // 12, (mo - 1) % 12 + 1, 1)
    return base + dt.timedelta(days=d - 1, hours=h, minutes=mi, seconds=s)


def brute_force(records, rounds):
    best = {}
    for pos, rec in enumerate(records):
        lines = java_split(rec, "\n")
        head = lines[0].split(" ")
        if len(lines) < 4 or len(head) < 5 or not re.fullmatch(r"[+-]?[0-9]+", head[1]):
            continue
        ts = lenient(head[4])
        if ts is None or ts > CUTOFF:
            continue
        art = int(head[1])
        if art not in best or ts > best[art][0]:
            best[art] = (ts, int(head[2]), head[3], lines[3])
    lines = []
    for ts, rev, title, main in best.values():
        links = [t for t in dict.fromkeys(java_split(main.replace("\t", " "), " ")) if t not in (title, "MAIN")]
        if links == [""]:
            links = []
        lines.append((ts, rev, title, links))
    rank = {}
    for _, _, title, links in lines:
        rank.setdefault(title, 0.0)
        for t in links:
            rank[t] = rank.get(t, 0.0) + 1.0 / len(links)
    rank = {t: 0.15 + 0.85 * s for t, s in rank.items()}
    kept = {}
    for ts, rev, title, links in sorted(lines):
        kept[title] = java_split(("MAIN " + " ".join(links)).split("--!--")[0], " ")[1:]
    for _ in range(rounds - 1):
        sums = dict.fromkeys(rank, 0.0)
        for title, links in kept.items():
            for t in links:
                sums[t] = sums.get(t, 0.0) + rank[title] / len(links)
        rank = {t: 0.15 + 0.85 * s for t, s in sums.items()}
    return rank


@pytest.mark.parametrize("rounds", [1, 2, 5])
def test_matches_brute_force(spark, rounds):
    body = "\n\n".join(RECORDS) + "\n\n"
    folder = data_folder(spark, dump_chunks=[(1, "d/a.txt", body)])
    got = {r["title"]: r["rank"] for r in JOBS["reference_compatible_ranks"](spark, folder, "2007-01-01T00:00:00Z", rounds).collect()}
    expected = brute_force(RECORDS, rounds)
    assert got.keys() == expected.keys()
    for t, v in expected.items():
        assert got[t] == pytest.approx(v, rel=1e-12), t
    assert "" in got and "a--!--b" in got


def test_times_far_ahead_are_left_out(spark):
    texts = ["2004-01-999999999T00:00:00Z", "2004-01-01T999999999:00:00Z", "999999999-01-01T00:00:00Z", "2004-99999999999999999999-01T00:00:00Z",
             "2004-999999999-01T00:00:00Z", "2004-01-01T00:00:999999999999999Z", "2004-01-01T00:2147483647:00Z", "2004-01-32T25:00:00Z"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(lenient_ts("t")).collect()
    assert [r[0] for r in rows[:6]] == [None] * 6 and rows[7][0] == dt.datetime(2004, 2, 2, 1)
