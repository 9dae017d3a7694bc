"""Skip patterns of any number, restarts, and text that holds line ends and tabs.  All rows are made up."""

import pytest
from pyspark.sql import functions as F

from linkrank.operators import revisions as rv
from linkrank.operators import text as tx
from linkrank.plans import file_jobs
from linkrank.plans.rank_jobs import run_rank_job
from linkrank.sources.records import THREE_TABS, cut_records


def test_skip_file_is_read_to_its_end(spark, tmp_path):
    (tmp_path / "skip.txt").write_text("\\.\n" * 10_001 + ",\n")
    (tmp_path / "text.txt").write_text("a,b\n")
    counts = file_jobs.word_count_files(spark, str(tmp_path / "text.txt"), str(tmp_path / "out"), [str(tmp_path / "skip.txt")])
    assert [tuple(r) for r in counts.collect()] == [("ab", 1)]


def test_thousands_of_patterns(spark):
    line = spark.createDataFrame([("a1999 b",), (None,)], "text string")
    got = line.select(tx.strip_patterns(F.col("text"), [str(n) for n in range(3000, 0, -1)])).collect()
    assert [r[0] for r in got] == ["a b", None]


def test_lower_casing_follows_unicode(spark):
    row = spark.createDataFrame([("TITLE İ ΣΑΣ",)], "text string").select(tx.fold_case(F.col("text"))).first()
    assert row[0] == "TITLE İ ΣΑΣ".lower()


def test_restart_refuses_other_settings_and_recovers_from_a_half_written_end(spark, tmp_path):
    pages = spark.createDataFrame([("A\tb", ["C\r"]), ("C\r", [])], "title string, links array<string>")
    out = tmp_path / "run"
    (out / "ranks").mkdir(parents=True)  # an interrupted write without its marker
    (out / "ranks" / "part-0").write_text("A")
    ranks = run_rank_job(spark, pages, 2, str(out), settings="2002")
    assert {r["title"]: round(r["rank"], 9) for r in ranks.collect()} == {"A\tb": 0.15, "C\r": 0.2775}
    with pytest.raises(FileExistsError):
        run_rank_job(spark, pages, 2, str(out), settings="2002")
    (out / "ranks").rename(out / "kept")
    with pytest.raises(ValueError, match="another run"):
        run_rank_job(spark, pages, 2, str(out), settings="2007")
    assert run_rank_job(spark, pages.limit(0), 2, str(out), settings="2002").count() == 2  # from the saved graph


def test_line_feeds_are_records_of_tab_separated_text(spark):
    blob = spark.createDataFrame([(1, "\nA 1\t\t\t\n\t\t\t\t\t\tB 2")], "id long, body string")
    rows = cut_records(blob, "id", sep=THREE_TABS, strip=False).collect()
    assert [(r["record_no"], r["record"]) for r in rows] == [(1, "\nA 1"), (2, "\n"), (3, "B 2")]


def test_delay_does_not_depend_on_the_time_zone(spark):
    row = "1L article_id, 1L rev_id, 'A' title, '2007-03-11T02:30:00Z' ts_text, timestamp_ntz'2007-03-12 02:45:00' ingested_at"
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert rv.late_revisions(spark.sql(f"select {row}")).first()["delay_seconds"] == 87_300
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
