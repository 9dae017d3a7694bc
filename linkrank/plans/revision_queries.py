"""Questions about the revision history itself: validity, copies, activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import editor_days, history
from linkrank.operators import revisions as rv
from linkrank.plans import DEFAULT_AS_OF
from linkrank.session import new_output_dir
from linkrank.sources.tables import read_revisions


def revisions_as_of(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Valid revisions at or before the cutoff, one per rev_id, with parsed times."""
    return rv.revisions_as_of(read_revisions(spark, data_dir), as_of)


def latest_revision_as_of(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each article's newest valid revision at the cutoff."""
    return rv.latest_revision_as_of(read_revisions(spark, data_dir), as_of)


def invalid_timestamp_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of revisions with a missing or malformed time, with the fault."""
    return rv.invalid_timestamp_revisions(read_revisions(spark, data_dir))


def late_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions first delivered more than a day after they were made."""
    return rv.late_revisions(read_revisions(spark, data_dir))


def revision_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and cleaned outlinks of every distinct revision."""
    return rv.revision_links(read_revisions(spark, data_dir))


def title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles each article carried and when: renames show as several rows."""
    return rv.title_history(read_revisions(spark, data_dir))


def revisions_per_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edit activity per article."""
    return rv.revisions_per_article(read_revisions(spark, data_dir))


def editor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions and articles touched by each editor."""
    return rv.editor_activity(read_revisions(spark, data_dir))


def yearly_revision_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edit volume per calendar year."""
    return rv.yearly_revision_counts(read_revisions(spark, data_dir))


def shared_titles(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Titles claimed by several articles at the cutoff, and which claim wins."""
    return rv.shared_titles(read_revisions(spark, data_dir), as_of)


def link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each link of each article appeared and disappeared."""
    return history.link_history(read_revisions(spark, data_dir))


def reverted_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits that undo others by restoring an article's earlier links."""
    return history.reverted_edits(read_revisions(spark, data_dir))


def editor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's new editors still edit in later months."""
    return history.editor_retention(read_revisions(spark, data_dir))


def calendar_periods(first_year: int, last_year: int) -> list[tuple[dt.date, dt.date]]:
    """Every month and every year of these years, and all of them together, as first and last day."""
    starts = [dt.date(y, m, 1) for y in range(first_year, last_year + 1) for m in range(1, 13)] + [dt.date(last_year + 1, 1, 1)]
    months = [(a, b - dt.timedelta(days=1)) for a, b in zip(starts, starts[1:])]
    years = [(dt.date(y, 1, 1), dt.date(y, 12, 31)) for y in range(first_year, last_year + 1)]
    return [*months, *years, (dt.date(first_year, 1, 1), dt.date(last_year, 12, 31))]


def editors_in_any_period(
    spark: SparkSession, data_dir: str, periods: list[tuple[dt.date, dt.date]] | None = None, out_dir: str | None = None
) -> DataFrame:
    """How many different people edited in each period, from daily summaries stored in ``<out>/days``.

    Without ``periods``: every month and year from 2001 to 2010, and the whole time.
    """
    days = f"{out_dir or new_output_dir(spark, 'editor_days')}/days"
    editor_days.add_editor_days(read_revisions(spark, data_dir), days)
    wanted = spark.createDataFrame(periods or calendar_periods(2001, 2010), "first_day date, last_day date")
    return editor_days.editors_in_periods(spark, days, wanted)
