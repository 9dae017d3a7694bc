"""Jobs over raw dump text and tab-separated tagged records."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import alpha_bucket
from linkrank.functions.timestamps import parse_cutoff
from linkrank.operators import rank as rk
from linkrank.operators import snapshot as snap
from linkrank.plans import DEFAULT_AS_OF, DEFAULT_ROUNDS
from linkrank.plans.rank_jobs import run_rank_job
from linkrank.session import new_output_dir
from linkrank.sources import files
from linkrank.sources import records as rec
from linkrank.sources.record_files import read_record_files, write_text_files
from linkrank.sources.tables import read_dump_chunks, read_tagged_blobs
from linkrank.sources.text_output import read_partitioned_kv, write_partitioned_kv

REVISION_TABLE_COLUMNS = ["rev_id", "article_id", "title", "ts", "main"]


def parse_dump_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed revision rows of every kept dump record (ts NULL when invalid)."""
    return rec.parse_dump(read_dump_chunks(spark, data_dir))


def dump_record_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump records that cannot become valid revisions, with the first failing reason."""
    return rec.record_rejects(rec.cut_records(read_dump_chunks(spark, data_dir), "chunk_id"), "chunk_id")


def dump_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load dump text into a typed revision table with a quarantine beside it.

    Writes ``<out>/revisions`` (one row per distinct rev_id; a rev_id seen in
    several records keeps the one in the smallest chunk, then the earliest
    in its body) and ``<out>/quarantine`` (chunk_id, record, reason).
    Returns the revision table as written.
    """
    out = out_dir or new_output_dir(spark, "dump_ingest")
    files.require_new(spark, out)
    typed = rec.record_fields(rec.cut_records(read_dump_chunks(spark, data_dir), "chunk_id"))
    # Parse the dump once for both outputs; the record text is kept only for
    # rejected records, so the persisted rows are about the size of the link lines.
    records = typed.select(
        "chunk_id", "record_no", "article_id", "rev_id", "title", "ts", "main", "reason",
        F.when(F.col("reason").isNotNull(), F.col("record")).alias("record"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    good = records.where(F.col("reason").isNull())
    first = good.groupBy("rev_id").agg(
        F.min(F.struct("chunk_id", "record_no", "article_id", "title", "ts", "main")).alias("r")
    )
    table = first.select("rev_id", "r.article_id", "r.title", "r.ts", "r.main")
    table.write.mode("errorifexists").parquet(f"{out}/revisions")
    records.where(F.col("reason").isNotNull()).select("chunk_id", "record", "reason").write.mode(
        "errorifexists"
    ).parquet(f"{out}/quarantine")
    records.unpersist()
    return spark.read.parquet(f"{out}/revisions").select(*REVISION_TABLE_COLUMNS)


def _dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    records = rec.cut_records(read_dump_chunks(spark, data_dir), "chunk_id")
    return records.select(F.explode(rec.record_lines(F.col("record"))).alias("line"))


def dump_tag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per leading tag over all dump records."""
    lines = _dump_lines(spark, data_dir)
    return lines.groupBy(rec.line_key(F.col("line")).alias("key")).agg(F.count(F.lit(1)).alias("n"))


def _record_profile(records: DataFrame) -> DataFrame:
    return records.agg(
        F.count(F.lit(1)).alias("n_records"),
        F.coalesce(F.sum(F.size(rec.record_lines(F.col("record")))), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.sum(F.octet_length("record")), F.lit(0)).cast("long").alias("n_bytes"),
    )


def dump_record_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks, records, non-empty lines and record bytes of the dump."""
    chunks = read_dump_chunks(spark, data_dir)
    per_chunk = chunks.select(rec.record_array(F.col("body")).alias("records"))
    return per_chunk.agg(
        F.count(F.lit(1)).alias("n_chunks"),
        F.coalesce(F.sum(F.size("records")), F.lit(0)).cast("long").alias("n_records"),
        F.coalesce(
            F.sum(F.aggregate("records", F.lit(0), lambda acc, r: acc + F.size(rec.record_lines(r)))), F.lit(0)
        ).cast("long").alias("n_lines"),
        F.coalesce(
            F.sum(F.aggregate("records", F.lit(0).cast("long"), lambda acc, r: acc + F.octet_length(r))), F.lit(0)
        ).cast("long").alias("n_bytes"),
    )


def pagerank_as_of_from_dump(
    spark: SparkSession,
    data_dir: str,
    as_of: str = DEFAULT_AS_OF,
    rounds: int = DEFAULT_ROUNDS,
    out_dir: str | None = None,
) -> DataFrame:
    """From raw dump text to ranks at the cutoff, writing every stage's output.

    Writes the snapshot as adjacency lines, the state after every non-final
    round, and the final ``title<TAB>rank`` lines; a stopped run restarts
    from its last completed round.
    """
    parse_cutoff(as_of)
    rk.check_rounds(rounds)
    out = out_dir or new_output_dir(spark, "dump_pagerank")
    revisions = rec.dump_as_revisions(read_dump_chunks(spark, data_dir))
    pages = snap.link_snapshot(revisions, as_of).select("title", "links")
    return run_rank_job(spark, pages, rounds, out, settings=f"dump table {data_dir} as of {as_of}")


def parse_tagged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed revision rows of the tab-separated records."""
    return rec.parse_tagged(read_tagged_blobs(spark, data_dir))


def line_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading key of every non-empty line of every tab-separated record."""
    records = rec.cut_records(read_tagged_blobs(spark, data_dir), "blob_id", sep=rec.THREE_TABS, strip=False)
    lines = records.select(
        "blob_id", "record_no", F.posexplode(rec.record_lines(F.col("record"))).alias("pos", "line")
    )
    return lines.select(
        "blob_id",
        F.col("record_no").cast("int").alias("record_no"),
        (F.col("pos") + 1).cast("int").alias("line_no"),
        rec.line_key(F.col("line")).alias("key"),
    )


def tagged_record_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, non-empty lines and record bytes of the tab-separated input."""
    return _record_profile(rec.cut_records(read_tagged_blobs(spark, data_dir), "blob_id", sep=rec.THREE_TABS, strip=False))


def line_key_count_job(
    spark: SparkSession, data_dir: str, n_buckets: int = 4, out_dir: str | None = None
) -> DataFrame:
    """Lines per leading key, written into alphabetical buckets, with input totals.

    Writes ``<out>/counts/bucket=N`` (sorted ``key<TAB>n`` lines) and
    ``<out>/stats`` (records, lines, bytes).  Returns (key, n, bucket).
    """
    out = out_dir or new_output_dir(spark, "line_key_count")
    files.require_new(spark, out)
    records = rec.cut_records(read_tagged_blobs(spark, data_dir), "blob_id", sep=rec.THREE_TABS, strip=False)
    lines = records.select(F.explode(rec.record_lines(F.col("record"))).alias("line"))
    counts = lines.groupBy(rec.line_key(F.col("line")).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("bucket", alpha_bucket("key", n_buckets))
    write_partitioned_kv(counts, f"{out}/counts", "key", "n", "bucket")
    _record_profile(records).write.mode("errorifexists").parquet(f"{out}/stats")
    back = read_partitioned_kv(spark, f"{out}/counts", "bucket")
    return back.select("key", F.col("value").cast("long").alias("n"), "bucket")


def record_files_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write dump and tagged text as files, then load their records in parallel.

    Every body is a file of its own below ``<out>/dump`` or ``<out>/tagged``.
    One row per record: source, file_id (the body's id) and record.
    """
    out = out_dir or new_output_dir(spark, "record_files")
    files.require_new(spark, out)
    bodies = (
        ("dump", read_dump_chunks(spark, data_dir), "chunk_id", rec.BLANK_LINE),
        ("tagged", read_tagged_blobs(spark, data_dir), "blob_id", rec.THREE_TABS),
    )
    loaded = []
    for source, table, key, sep in bodies:
        write_text_files(table, f"{out}/{source}", key, "body")
        records = read_record_files(spark, f"{out}/{source}", sep)
        file_id = F.regexp_extract("file", r"(-?[0-9]+)\.txt$", 1).cast("long")
        loaded.append(records.select(F.lit(source).alias("source"), file_id.alias("file_id"), "record"))
    return loaded[0].union(loaded[1])
