"""Streaming jobs run over a data folder's tables.

The table file itself is the stream source (new files matching it would
arrive as later batches); a job started again with the same output folder
continues from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.session import new_output_dir
from linkrank.sources.tables import stream_source
from linkrank.streaming import jobs


def _dirs(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or new_output_dir(spark, name)


def snapshot_upsert_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Newest revision per article, kept current over the revision stream."""
    out = _dirs(spark, "snapshot_upsert", out_dir)
    return jobs.snapshot_upsert_stream(spark, stream_source(data_dir, "revisions"), f"{out}/table", f"{out}/checkpoint")


def daily_edit_counts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct revisions and articles per day, kept current over the revision stream."""
    out = _dirs(spark, "daily_edits", out_dir)
    return jobs.daily_edit_counts_stream(spark, stream_source(data_dir, "revisions"), f"{out}/tables", f"{out}/checkpoint")


def edit_bursts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each article's bursts of edits, kept current over the revision stream."""
    out = _dirs(spark, "edit_bursts", out_dir)
    return jobs.edit_bursts_stream(spark, stream_source(data_dir, "revisions"), f"{out}/tables", f"{out}/checkpoint")


def word_count_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts kept current over the text-line stream."""
    out = _dirs(spark, "word_count_stream", out_dir)
    return jobs.word_count_stream(spark, stream_source(data_dir, "text_lines"), f"{out}/table", f"{out}/checkpoint")


def live_pagerank_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, rounds: int = 5) -> DataFrame:
    """Ranks recomputed after every batch of the revision stream."""
    out = _dirs(spark, "live_pagerank", out_dir)
    return jobs.live_pagerank_stream(
        spark, stream_source(data_dir, "revisions"), f"{out}/tables", f"{out}/checkpoint", rounds
    )
