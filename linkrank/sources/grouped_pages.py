"""Pages stored clustered by their link group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COLUMNS = ["group_id", "article_id", "title", "links", "n_links", "seed"]


def write_grouped_pages(df: DataFrame, path: str) -> None:
    """Write pages range-partitioned on (group_id, title) and sorted in every file.

    A group's pages are contiguous, so readers of one group touch few files
    and Parquet statistics on group_id skip the rest.
    """
    (
        df.select(*COLUMNS)
        .repartitionByRange("group_id", "title")
        .sortWithinPartitions("group_id", "title")
        .write.mode("errorifexists")
        .parquet(path)
    )


def read_grouped_pages(spark: SparkSession, path: str, group_id: int | None = None) -> DataFrame:
    """Read grouped pages back, optionally one group (pushed down to the scan)."""
    df = spark.read.parquet(path).select(*COLUMNS)
    return df if group_id is None else df.where(df.group_id == group_id)
