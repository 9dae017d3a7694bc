"""Plain text files: line and record readers, sorted, sharded and bucketed writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import alpha_bucket, hash_shard
from linkrank.sources.record_files import read_record_files
from linkrank.sources.records import BLANK_LINE
from linkrank.sources.text_output import write_kv, write_partitioned_kv


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files at path, one row each (``text``)."""
    return spark.read.text(path).withColumnRenamed("value", "text")


def read_records(spark: SparkSession, path: str, sep: str = BLANK_LINE) -> DataFrame:
    """Multi-line records of text files, one row each (``text``), each exactly once.

    Large files are divided among tasks; see ``read_record_files``.
    """
    return read_record_files(spark, path, sep).select(F.col("record").alias("text"))


def sort_by_key(df: DataFrame, key: str, shard: str | None = None) -> DataFrame:
    """Order rows by key: a total order, or by key within each shard value.

    The total order is a range-partitioned sort; with a shard column the
    rows are range-partitioned on (shard, key) so each shard's rows are
    contiguous and sorted, spread over as many tasks as needed.
    """
    if shard is None:
        return df.orderBy(key)
    return df.repartitionByRange(shard, key).sortWithinPartitions(shard, key)


def write_hash_shards(df: DataFrame, path: str, key: str, value: str, n: int = 4) -> None:
    """Write ``key<TAB>value`` lines into n shards ``shard=i``, each sorted by key."""
    write_partitioned_kv(df.withColumn("shard", hash_shard(key, n)), path, key, value, "shard")


def write_alpha_buckets(df: DataFrame, path: str, key: str, value: str, n: int = 4) -> None:
    """Write ``key<TAB>value`` lines into alphabetical buckets ``bucket=i``, each sorted."""
    write_partitioned_kv(df.withColumn("bucket", alpha_bucket(key, n)), path, key, value, "bucket")


__all__ = ["read_lines", "read_records", "sort_by_key", "write_alpha_buckets", "write_hash_shards", "write_kv"]
