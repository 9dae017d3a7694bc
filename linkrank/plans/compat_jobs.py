"""Ranks under the legacy rules, for comparing with ranks printed under them.

The regular jobs apply strict, deterministic rules.  This job applies the
legacy ones instead:

* revision times are parsed leniently (30 February rolls over to March,
  text after the closing Z is ignored); the cutoff is inclusive;
* among an article's revisions with the newest time, the first to arrive
  (smallest chunk, then earliest in its chunk) wins;
* a link line is split at single spaces after tabs become spaces, so a
  doubled separator yields a link to the empty title, kept when the page
  has other links;
* when several articles carry one title, all of them send rank in the first
  round; from the second round on the title keeps one link list (here the
  newest claim's);
* from the second round on, a link list is cut at the first ``--!--``
  inside it, as the legacy state text was;
* the ranks are printed as ``title<TAB>rank`` with Java's double text.

Records the legacy rules cannot read (fewer than four lines, a non-numeric
article id, fewer than five header fields) are skipped rather than failing
the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.timestamps import lenient_ts, parse_cutoff
from linkrank.operators import rank as rk
from linkrank.plans import DEFAULT_AS_OF, DEFAULT_ROUNDS
from linkrank.sources.rank_state import STATE_MARK, rank_line
from linkrank.sources.records import cut_records
from linkrank.sources.tables import read_dump_chunks


def _java_split(text, sep: str):
    """split(sep) as Java does it: trailing empty pieces dropped."""
    trimmed = F.regexp_replace(text, f"({sep})+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, sep))


def _lines(chunks: DataFrame, as_of: str) -> DataFrame:
    cut = parse_cutoff(as_of)
    records = cut_records(chunks, "chunk_id")
    lines = _java_split(F.col("record"), "\n")
    head = F.split(F.get(lines, 0), " ")
    typed = records.select(
        "chunk_id",
        "record_no",
        F.size(lines).alias("n_lines"),
        F.size(head).alias("n_fields"),
        F.get(head, 1).alias("id_text"),
        F.get(head, 2).try_cast("long").alias("rev_id"),
        F.get(head, 3).alias("title"),
        lenient_ts(F.get(head, 4)).alias("ts"),
        F.get(lines, 3).alias("main"),
    )
    kept = typed.where(
        (F.col("n_lines") >= 4)
        & (F.col("n_fields") >= 5)
        & F.col("id_text").rlike(r"^[+-]?[0-9]+$")
        & F.col("ts").isNotNull()
        & (F.col("ts") <= cut.literal)
    ).withColumn("article_id", F.col("id_text").try_cast("long"))
    best = kept.groupBy("article_id").agg(
        F.max(F.struct("ts", (-F.col("chunk_id")).alias("c"), (-F.col("record_no")).alias("r"), "rev_id", "title", "main")).alias("w")
    )
    tokens = _java_split(F.regexp_replace("w.main", "\t", " "), " ")
    links = F.array_distinct(F.array_remove(F.array_remove(tokens, "MAIN"), F.col("w.title")))
    non_empty = F.array_remove(links, "")
    # An empty link survives only when it is not alone (it then prints first).
    links = F.when(F.size(non_empty) > 0, links).otherwise(non_empty)
    return best.select(
        "article_id", F.col("w.title").alias("title"), F.col("w.ts").alias("ts"), F.col("w.rev_id").alias("rev_id"), links.alias("links")
    )


def reference_compatible_ranks(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Ranks with the legacy parsing and tie rules: (title, rank, line)."""
    rk.check_rounds(rounds)
    lines = rk.materialize(_lines(read_dump_chunks(spark, data_dir), as_of))
    sends = lines.where(F.size("links") > 0).select(
        F.explode("links").alias("dst"), (F.lit(1.0) / F.size("links")).alias("share")
    )
    vertex_titles = lines.select("title").unionByName(lines.select(F.explode("links").alias("title"))).distinct()
    first = rk.materialize(rk.damped_sum(vertex_titles, sends))
    if rounds == 1:
        ranks = first
    else:
        kept = lines.groupBy("title").agg(F.max(F.struct("ts", "rev_id", "links")).alias("w"))
        text = F.concat(F.lit("MAIN "), F.array_join("w.links", " "))
        cut_text = F.substring_index(text, STATE_MARK, 1)
        tokens = _java_split(cut_text, " ")
        pages = kept.select("title", F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))).alias("links"))
        ranks = rk.pagerank(pages, rounds - 1, init=first, extra_titles=first.select("title")).select("title", "rank")
    return ranks.select("title", "rank", rank_line("title", "rank").alias("line"))
