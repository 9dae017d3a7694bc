"""Typed readers for the stored tables, each with an explicit schema.

An explicit schema means no inference pass over the files and a stable
result type; Parquet then prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVISIONS = T.StructType(
    [
        T.StructField("rev_id", T.LongType()),
        T.StructField("article_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("ts_text", T.StringType()),
        T.StructField("editor", T.StringType()),
        T.StructField("editor_id", T.LongType()),
        T.StructField("main", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

DUMP_CHUNKS = T.StructType(
    [
        T.StructField("chunk_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

TAGGED_BLOBS = T.StructType(
    [T.StructField("blob_id", T.LongType()), T.StructField("body", T.StringType())]
)

LINES = T.StructType([T.StructField("line", T.StringType())])

TEXT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("article_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]
)

SKIP_PATTERNS = T.StructType(
    [T.StructField("pattern_id", T.IntegerType()), T.StructField("pattern", T.StringType())]
)

PAGE_STATES = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("since", T.TimestampNTZType()),
        T.StructField("namespace", T.IntegerType()),
        T.StructField("redirect_to", T.StringType()),
    ]
)

SCHEMAS = {
    "revisions": REVISIONS,
    "dump_chunks": DUMP_CHUNKS,
    "tagged_blobs": TAGGED_BLOBS,
    "adjacency_lines": LINES,
    "state_lines": LINES,
    "text_lines": TEXT_LINES,
    "skip_patterns": SKIP_PATTERNS,
    "page_states": PAGE_STATES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_source(data_dir: str, name: str) -> str:
    """Path for reading one stored table as a stream.

    A file stream source needs a folder or a glob, so the table file is
    named by a glob that matches only itself.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "revisions")


def read_dump_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dump_chunks")


def read_tagged_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tagged_blobs")


def read_adjacency_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "adjacency_lines")


def read_state_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "state_lines")


def read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def read_skip_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "skip_patterns")


def read_page_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_states")


def write_revisions(df: DataFrame, path: str) -> None:
    """Store a revisions table ordered by revision time.

    Rows are range-partitioned and sorted on ``ts_text``, so every file and
    row group covers a narrow time range.  The cutoff filter that the
    readers push into the scan (``ts_text <= cutoff``) can then skip whole
    row groups by their min/max statistics instead of reading the history
    after the cutoff.
    """
    (
        df.select(*[f.name for f in REVISIONS.fields])
        .repartitionByRange("ts_text")
        .sortWithinPartitions("ts_text")
        .write.mode("errorifexists")
        .parquet(path)
    )
