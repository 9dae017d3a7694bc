"""Word counting jobs over the page text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import alpha_bucket, hash_shard, tokens
from linkrank.functions.timestamps import parse_cutoff
from linkrank.operators import snapshot as snap
from linkrank.operators import text as tx
from linkrank.operators.rank import materialize, pagerank
from linkrank.plans import DEFAULT_ROUNDS
from linkrank.session import new_output_dir
from linkrank.sources import files
from linkrank.sources.adjacency import read_lines
from linkrank.sources.tables import read_revisions, read_skip_patterns, read_text_lines
from linkrank.sources.text_output import read_partitioned_kv, write_kv, write_partitioned_kv


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_lines(spark, data_dir)


def _read_counts(spark: SparkSession, path: str) -> DataFrame:
    lines = read_lines(spark, path)
    return lines.select(
        F.expr("substr(line, 1, length(line) - length(substring_index(line, '\t', -1)) - 1)").alias("word"),
        F.substring_index("line", "\t", -1).cast("long").alias("n"),
    )


def word_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count tokens over all text and write ``word<TAB>count`` lines ordered by word."""
    out = out_dir or new_output_dir(spark, "word_count")
    files.require_new(spark, out)
    write_kv(tx.word_counts(_lines(spark, data_dir)), out, "word", "n", ordered=True)
    return _read_counts(spark, out)


def word_count_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token frequencies per (article_id, word)."""
    return tx.word_counts(_lines(spark, data_dir), keys=["article_id"])


def top_words_per_page(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent words of every page."""
    counts = tx.word_counts(_lines(spark, data_dir), keys=["article_id"])
    return tx.top_words_per_key(counts, "article_id", k)


def word_count_sharded_job(
    spark: SparkSession, data_dir: str, n_shards: int = 4, out_dir: str | None = None
) -> DataFrame:
    """Counts written as shards ``shard=N``, a word's shard fixed by its hash."""
    out = out_dir or new_output_dir(spark, "word_count_sharded")
    files.require_new(spark, out)
    counts = tx.word_counts(_lines(spark, data_dir)).withColumn("shard", hash_shard("word", n_shards))
    write_partitioned_kv(counts, out, "word", "n", "shard")
    back = read_partitioned_kv(spark, out, "shard")
    return back.select(F.col("key").alias("word"), F.col("value").cast("long").alias("n"), "shard")


def alpha_bucket_word_counts(
    spark: SparkSession, data_dir: str, n_buckets: int = 4, out_dir: str | None = None
) -> DataFrame:
    """Counts written into alphabetical buckets by first letter, non-letters last."""
    out = out_dir or new_output_dir(spark, "word_count_buckets")
    files.require_new(spark, out)
    counts = tx.word_counts(_lines(spark, data_dir)).withColumn("bucket", alpha_bucket("word", n_buckets))
    write_partitioned_kv(counts, out, "word", "n", "bucket")
    back = read_partitioned_kv(spark, out, "bucket")
    return back.select(F.col("key").alias("word"), F.col("value").cast("long").alias("n"), "bucket")


def word_count_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of lower-cased words."""
    return tx.word_counts(_lines(spark, data_dir), tx.fold_case(F.col("text")))


def _patterns(spark: SparkSession, data_dir: str) -> list[str]:
    return tx.ordered_patterns(read_skip_patterns(spark, data_dir))


def word_count_with_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts after deleting every skip-pattern match, case kept."""
    pats = _patterns(spark, data_dir)
    return tx.word_counts(_lines(spark, data_dir), tx.strip_patterns(F.col("text"), pats))


def lines_without_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with each skip-pattern match deleted, case kept."""
    pats = _patterns(spark, data_dir)
    return _lines(spark, data_dir).select("line_id", tx.strip_patterns(F.col("text"), pats).alias("text"))


def word_count_filtered_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lower-case, delete skip patterns, count; write counts and the token total.

    Writes ``<out>/counts`` (``word<TAB>count`` lines ordered by word) and
    ``<out>/totals`` (n_words, the number of tokens counted).  The total is
    gathered by an observation on the same pass that writes the counts.
    """
    from pyspark.sql import Observation

    out = out_dir or new_output_dir(spark, "word_count_filtered")
    files.require_new(spark, out)
    pats = _patterns(spark, data_dir)
    text = tx.strip_patterns(tx.fold_case(F.col("text")), pats)
    words = _lines(spark, data_dir).select(F.explode(tokens(text)).alias("word"))
    seen = Observation("tokens")
    words = words.observe(seen, F.count(F.lit(1)).alias("n_words"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    write_kv(counts, f"{out}/counts", "word", "n", ordered=True)
    n_words = int(seen.get.get("n_words", 0))
    spark.createDataFrame([(n_words,)], "n_words long").write.mode("errorifexists").parquet(f"{out}/totals")
    return _read_counts(spark, f"{out}/counts")


def tokens_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token with its line and 1-based position."""
    return tx.token_rows(_lines(spark, data_dir), keep=["line_id"])


def total_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens, lines and lines without tokens."""
    return tx.line_totals(_lines(spark, data_dir))


def running_word_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per line and their running total in line_id order."""
    return tx.running_word_total(_lines(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent words."""
    return tx.top_words(tx.word_counts(_lines(spark, data_dir)), k)


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct words, with the exact token count."""
    words = _lines(spark, data_dir).select(F.explode(tokens("text")).alias("word"))
    return words.agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("n_distinct"),
        F.count(F.lit(1)).alias("n_tokens"),
    )


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Approximate k most frequent words from per-task heavy-hitter summaries."""
    words = _lines(spark, data_dir).select(F.explode(tokens("text")).alias("word"))
    return tx.approx_top_words(words, k)


def ranked_search_index(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2009-01-01T00:00:00Z",
    rounds: int = DEFAULT_ROUNDS,
    out_dir: str | None = None,
) -> DataFrame:
    """For every word the pages whose text has it, highest rank first; writes ``<out>/index``.

    Words are lower-cased, without skip patterns.  The files hold ascending
    ranges of (word, rank, title), so a frequent word's pages spread over
    several files and the first of them are the best hits.
    """
    parse_cutoff(as_of)
    out = out_dir or new_output_dir(spark, "search_index")
    files.require_new(spark, out)
    pages = materialize(snap.link_snapshot(read_revisions(spark, data_dir), as_of))
    ranks = pagerank(pages, rounds)
    text = tx.strip_patterns(tx.fold_case(F.col("text")), _patterns(spark, data_dir))
    # Counted for each article first, so a page with very many lines is joined as one row a word.
    counts = tx.word_counts(_lines(spark, data_dir), text, ["article_id"])
    ranked = pages.select("article_id", "title").join(ranks, "title").select("article_id", "title", "rank")
    hits = counts.join(ranked, "article_id").select("word", "title", "n", "rank")
    order = ["word", F.desc("rank"), "title"]
    hits.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(f"{out}/index")
    return spark.read.parquet(f"{out}/index")
