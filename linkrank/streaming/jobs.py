"""Streaming jobs over revisions and text lines.

All files that wait when a job starts are one batch unless ``files_per_batch``
limits it: each batch writes anew the parts of the stored tables that it
touches, so a backlog taken file by file would rewrite them once per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.functions.text import tokens
from linkrank.operators import rank as rk
from linkrank.operators import snapshot as snap
from linkrank.operators.history import edit_bursts
from linkrank.operators.revisions import valid_revisions
from linkrank.sources import files
from linkrank.sources.keyed_table import BUCKET, KeyedTables, bucket_of, keep_greatest, merge_keyed, read_keyed
from linkrank.sources.tables import REVISIONS, TEXT_LINES

LATEST_COLUMNS = ["article_id", "rev_id", "title", "ts", "main"]


def revision_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Revisions as a stream from Parquet files (a folder or a glob), explicit schema."""
    reader = spark.readStream.schema(REVISIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(stream: DataFrame, handle, checkpoint: str, output_mode: str = "append") -> None:
    query = (
        stream.writeStream.foreachBatch(handle)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _latest_in_batch(batch: DataFrame) -> DataFrame:
    valid = valid_revisions(batch)
    best = valid.groupBy("article_id").agg(F.max(F.struct("ts", "rev_id", "title", "main")).alias("w"))
    return best.select("article_id", "w.ts", "w.rev_id", "w.title", "w.main")


def merge_latest(spark: SparkSession, table: str, batch: DataFrame, n_buckets: int = 64) -> None:
    """Merge a batch of revisions into the latest-revision-per-article table.

    A stored row is replaced only by a greater (ts, rev_id), so late rows
    and re-deliveries never undo a newer revision.
    """
    resolve = keep_greatest(["ts", "rev_id"], ["article_id"], LATEST_COLUMNS)
    merge_keyed(spark, table, _latest_in_batch(batch), ["article_id"], resolve, n_buckets)


def snapshot_upsert_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keep a table of every article's newest valid revision current over a stream.

    Returns the table after the stream has been drained.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_latest(spark, table, batch)

    _run(revision_stream(spark, source, files_per_batch), handle, checkpoint)
    return read_keyed(spark, table).select(*LATEST_COLUMNS)


def daily_edit_counts_stream(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Daily counts of distinct valid revisions and articles over a stream.

    The table ``seen`` keeps one row per valid rev_id, partitioned by month; a
    batch adds only rev_ids not seen before (copies in any batch count
    once).  ``counts`` holds one row per day, partitioned by month;
    after each batch only the months the batch touched are recounted from
    ``seen`` and rewritten, so late rows update their own day.
    """

    def first_seen(both: DataFrame) -> DataFrame:
        pick = F.min(F.struct((~F.col("_new")).alias("old"), "article_id", "day")).alias("w")
        return both.groupBy("rev_id", "month").agg(pick).select(
            "rev_id", F.col("w.article_id").alias("article_id"), F.col("w.day").alias("day"), "month"
        )

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = (
            valid_revisions(batch)
            .select("rev_id", "article_id", F.to_date("ts").alias("day"))
            .dropDuplicates(["rev_id"])
            .withColumn("month", F.date_format("day", "yyyy-MM"))
        )
        tables = KeyedTables(spark, out_dir)
        merged = tables.merge("seen", rows, ["rev_id"], first_seen, partition_col="month")
        months = [r[0] for r in merged.select("month").distinct().collect()]
        if not months:
            return
        counts = tables.read("seen", months).groupBy("month", "day").agg(
            F.count(F.lit(1)).alias("n_revisions"), F.count_distinct("article_id").alias("n_articles")
        )
        tables.replace("counts", counts, "month", months)
        tables.publish()

    _run(revision_stream(spark, source, files_per_batch), handle, checkpoint)
    return KeyedTables(spark, out_dir).read("counts").select(
        F.col("day").cast("date").alias("day"), "n_revisions", "n_articles"
    )


def edit_bursts_stream(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Bursts of edits of every article, kept current over a stream of revisions.

    ``edits`` keeps one row per valid revision, its first delivery; after each
    batch the bursts of the parts it touched are cut anew, so late edits extend
    or join bursts however late they come.  Both tables change at once, and a
    batch that is replayed after a stop changes nothing.
    """
    columns = ["rev_id", "article_id", "ts", "editor", "ingested_at"]

    def first_delivery(both: DataFrame) -> DataFrame:
        first = both.groupBy("rev_id", BUCKET).agg(F.min(F.struct("ingested_at", "article_id", "ts", "editor")).alias("r"))
        return first.select("rev_id", "r.article_id", "r.ts", "r.editor", "r.ingested_at", BUCKET)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables = KeyedTables(spark, out_dir)
        merged = tables.merge("edits", valid_revisions(batch).select(*columns), ["article_id"], first_delivery)
        touched = [r[0] for r in merged.select(BUCKET).distinct().collect()]
        if touched or not tables.exists("bursts"):
            bursts = edit_bursts(merged).withColumn(BUCKET, bucket_of(["article_id"]))
            tables.replace("bursts", bursts, parts=touched)
            tables.publish()

    _run(revision_stream(spark, source, files_per_batch), handle, checkpoint)
    return KeyedTables(spark, out_dir).read("bursts").drop(BUCKET)


def word_count_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Word counts kept current while text lines stream in.

    The running counts are a streaming aggregation whose state Spark keeps
    in the checkpoint; each batch emits the new totals of the words it
    changed (update mode), and those totals replace the stored ones in a
    keyed table, so replaying a batch writes the same totals again.
    """
    reader = spark.readStream.schema(TEXT_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(source)
    counts = lines.select(F.explode(tokens("text")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    def newest(both: DataFrame) -> DataFrame:
        best = F.max(F.struct(F.col("_new"), F.col("n"))).alias("w")
        return both.groupBy("word", BUCKET).agg(best).select("word", F.col("w.n").alias("n"), BUCKET)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_keyed(spark, table, batch, ["word"], newest)

    _run(counts, handle, checkpoint, output_mode="update")
    if not files.exists(spark, table):
        return spark.createDataFrame([], T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())]))
    return read_keyed(spark, table).select("word", "n")


def live_pagerank_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    rounds: int = 5,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Rank the current link graph again after every batch of revisions.

    ``<out>/latest`` is the newest revision per article (merged per batch);
    after each batch the graph is rebuilt from it and ranked, and the ranks
    are written to ``<out>/ranks/batch=N``.  Returns the ranks of the last
    batch.
    """
    rk.check_rounds(rounds)
    latest_path, ranks_path = f"{out_dir}/latest", f"{out_dir}/ranks"

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_latest(spark, latest_path, batch)
        latest = read_keyed(spark, latest_path).select(*LATEST_COLUMNS)
        pages = snap.snapshot_detail(latest).select("title", "links")
        ranks = rk.pagerank(pages, rounds).select("title", "rank")
        ranks.write.mode("overwrite").parquet(f"{ranks_path}/batch={batch_id:08d}")

    _run(revision_stream(spark, source, files_per_batch), handle, checkpoint)
    batches = [n for n in files.child_names(spark, ranks_path) if n.startswith("batch=")]
    if not batches:
        raise RuntimeError("the stream delivered no revisions")
    return spark.read.parquet(f"{ranks_path}/{batches[-1]}").select("title", "rank")
