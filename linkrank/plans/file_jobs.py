"""The ranking and counting jobs over plain text files instead of tables.

These read dump files, text files or tab-separated record files from any
Spark path and write their results as text, the way batch jobs over a
file system are usually run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.timestamps import parse_cutoff
from linkrank.operators import rank as rk
from linkrank.operators import snapshot as snap
from linkrank.operators import text as tx
from linkrank.plans.rank_jobs import run_rank_job
from linkrank.sources import files
from linkrank.sources.records import THREE_TABS, records_as_revisions
from linkrank.sources.text_files import read_lines, read_records, write_alpha_buckets
from linkrank.sources.text_output import write_kv


def pagerank_dump_files(
    spark: SparkSession, input_path: str, out_dir: str, rounds: int, as_of: str
) -> DataFrame:
    """Rank the link graph of dump files at a cutoff; writes adjacency, states and ranks.

    ``<out>/ranks`` holds the final ``title<TAB>rank`` lines.  A stopped run
    started again with the same arguments continues from its last round.
    """
    parse_cutoff(as_of)
    rk.check_rounds(rounds)
    revisions = records_as_revisions(read_records(spark, input_path))
    pages = snap.link_snapshot(revisions, as_of).select("title", "links")
    return run_rank_job(spark, pages, rounds, out_dir, settings=f"dump files {input_path} as of {as_of}")


def word_count_files(
    spark: SparkSession,
    input_path: str,
    out_dir: str,
    skip_files: list[str] | None = None,
    ignore_case: bool = False,
) -> DataFrame:
    """Count words of text files, optionally lower-cased and with skip patterns removed.

    Skip files hold one regular expression per line; they are read once and
    applied to every line in file order (a repeated pattern once).  Writes
    ``<out>/counts`` (``word<TAB>count`` lines ordered by word) and
    ``<out>/totals`` (the number of tokens counted).
    """
    files.require_new(spark, out_dir)
    patterns: list[str] = []
    for f in skip_files or []:
        patterns.extend(r["text"] for r in read_lines(spark, f).select("text").collect() if r["text"])
    patterns = list(dict.fromkeys(patterns))
    lines = read_lines(spark, input_path)
    counts = tx.word_count_filtered(lines, ignore_case, patterns)
    write_kv(counts, f"{out_dir}/counts", "word", "n", ordered=True)
    counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_words")).write.parquet(f"{out_dir}/totals")
    return spark.read.text(f"{out_dir}/counts", lineSep="\n").select(
        F.expr("substr(value, 1, length(value) - length(substring_index(value, '\\t', -1)) - 1)").alias("word"),
        F.substring_index("value", "\t", -1).cast("long").alias("n"),
    )


def line_key_count_files(
    spark: SparkSession, input_path: str, out_dir: str, n_buckets: int = 4, sep: str = THREE_TABS
) -> DataFrame:
    """Lines per leading key over record files, in alphabetical buckets, with input totals."""
    files.require_new(spark, out_dir)
    records = read_records(spark, input_path, sep=sep)
    counts = tx.line_key_count(records)
    write_alpha_buckets(counts, f"{out_dir}/counts", "key", "n", n_buckets)
    tx.record_stats(records).write.parquet(f"{out_dir}/stats")
    return counts
