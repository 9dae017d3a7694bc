"""Every query that has SQL beside its code matches that SQL run in DuckDB."""

import pytest

from linkrank.jobs import JOBS
from tests.oracle import compare, run_sql, sql_names


@pytest.mark.parametrize("name", sql_names())
def test_query_matches_sql(spark, sf001, name):
    got = [tuple(r) for r in JOBS[name](spark, sf001).collect()]
    expected = run_sql(name, sf001)
    problem = compare(got, expected)
    assert problem is None, f"{name}: {problem}"


@pytest.mark.parametrize("name", sql_names())
def test_query_matches_sql_on_odd_rows(spark, odd_dir, name):
    got = [tuple(r) for r in JOBS[name](spark, odd_dir).collect()]
    problem = compare(got, run_sql(name, odd_dir))
    assert problem is None, f"{name}: {problem}"


@pytest.mark.parametrize("name", ["late_revisions", "yearly_revision_counts", "daily_edit_counts_stream",
                                  "snapshot_growth_by_year", "revisions_upsert"])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf0001, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = [tuple(r) for r in JOBS[name](spark, sf0001).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert compare(got, run_sql(name, sf0001)) is None
