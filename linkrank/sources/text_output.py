"""Key/value text output, whole or split into shards and alphabetical buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kv_line(key: str, value: str):
    return F.concat(F.col(key), F.lit("\t"), F.col(value).cast("string"))


def write_kv(df: DataFrame, path: str, key: str, value: str, ordered: bool = False) -> None:
    """Write ``key<TAB>value`` lines; ``ordered`` gives a total order by key.

    The total order comes from a range-partitioned sort, so every output
    file holds a contiguous key range and the files in name order are
    sorted; no single task sees all rows.
    """
    out = df.select(F.col(key), kv_line(key, value).alias("value"))
    if ordered:
        out = out.orderBy(key)
    out.select("value").write.mode("errorifexists").text(path)


def write_partitioned_kv(
    df: DataFrame, path: str, key: str, value: str, part_col: str
) -> None:
    """One folder per value of part_col (``part_col=N``), each sorted by key.

    Rows are range-partitioned on (part_col, key) and sorted inside each task,
    so a shard may span several files but its files, in name order, hold
    ascending key ranges; no task has to hold a whole shard.
    """
    out = df.select(F.col(part_col), F.col(key), kv_line(key, value).alias("value"))
    (
        out.repartitionByRange(part_col, key)
        .sortWithinPartitions(part_col, key)
        .select(part_col, "value")
        .write.mode("errorifexists")
        .partitionBy(part_col)
        .text(path)
    )


def read_partitioned_kv(spark: SparkSession, path: str, part_col: str) -> DataFrame:
    """Read back what write_partitioned_kv wrote: (part_col, key, value text)."""
    lines = spark.read.text(path, lineSep="\n")
    # Keys may hold tabs; the value never does, so the line splits at its last tab.
    after = F.substring_index("value", "\t", -1)
    before = F.expr("substr(value, 1, length(value) - length(substring_index(value, '\t', -1)) - 1)")
    return lines.select(F.col(part_col).cast("int").alias(part_col), before.alias("key"), after.alias("value"))
