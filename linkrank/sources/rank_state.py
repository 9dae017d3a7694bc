"""Rank-state text: ``title<TAB>score--!--MAIN l1 l2 ...``.

A page's line carries its links after the tag; a linked title without a
page has nothing after the marker.  The score text is Java's shortest
round-trip form of the double, so reading it back gives the same value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import clean_links, link_tokens
from linkrank.sources.adjacency import split_first

# Separates the score from the link text in a state line.
STATE_MARK = "--!--"

# A decimal number, optionally signed, optionally with an exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_rank_state_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per valid title: (title, score, links); links NULL for a non-page.

    Lines without a tab or marker, with an empty title or a non-numeric
    score are ignored, identical lines count once.  A title on several
    lines takes the largest score and the union of links, and is a page if
    any of its lines has link text.
    """
    distinct_lines = lines.select(F.col(line_col).alias("line")).where(F.col("line").isNotNull()).distinct()
    title, value = split_first(F.col("line"), "\t")
    step = distinct_lines.select(title.alias("title"), value.alias("value"))
    score_text, rest = split_first(F.col("value"), STATE_MARK)
    parsed = step.select("title", score_text.alias("score_text"), rest.alias("rest")).where(
        F.col("title").isNotNull()
        & (F.col("title") != "")
        & F.col("rest").isNotNull()
        & F.col("score_text").rlike(DECIMAL_PATTERN)
    )
    typed = parsed.select(
        "title",
        F.col("score_text").cast("double").alias("score"),
        (F.col("rest") != "").alias("is_page"),
        link_tokens("rest").alias("raw"),
    )
    grouped = typed.groupBy("title").agg(
        F.max("score").alias("score"),
        F.max("is_page").alias("is_page"),
        F.flatten(F.collect_list("raw")).alias("raw"),
    )
    return grouped.select(
        "title",
        "score",
        F.when(F.col("is_page"), clean_links(F.col("raw"), F.col("title"))).alias("links"),
    )


def rank_text(rank: Column | str) -> Column:
    """Decimal text of a double that reads back to exactly the same value."""
    r = F.col(rank) if isinstance(rank, str) else rank
    return r.cast("string")


def state_line(title: Column | str, rank: Column | str, links: Column | str) -> Column:
    """``title<TAB>rank--!--MAIN links`` for a page, ``title<TAB>rank--!--`` otherwise."""
    t = F.col(title) if isinstance(title, str) else title
    ln = F.col(links) if isinstance(links, str) else links
    tail = F.when(ln.isNull(), F.lit("")).otherwise(F.concat(F.lit("MAIN "), F.array_join(ln, " ")))
    return F.concat(t, F.lit("\t"), rank_text(rank), F.lit(STATE_MARK), tail)


def rank_line(title: Column | str, rank: Column | str) -> Column:
    """Final result line: ``title<TAB>rank``."""
    t = F.col(title) if isinstance(title, str) else title
    return F.concat(t, F.lit("\t"), rank_text(rank))


def write_rank_state(state: DataFrame, path: str, as_text: bool = False) -> None:
    """Save (title, rank, links) so a later run can resume from it.

    Parquet by default; ``as_text`` writes ``title<TAB>rank--!--MAIN ...``
    lines instead.
    """
    if as_text:
        out = state.select(state_line("title", "rank", "links").alias("value"))
        out.write.mode("errorifexists").text(path)
    else:
        state.select("title", "rank", "links").write.mode("errorifexists").parquet(path)


def read_rank_state(spark, path: str, as_text: bool = False) -> DataFrame:
    """Load state saved by write_rank_state as (title, rank, links)."""
    if as_text:
        lines = spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")
        return parse_rank_state_lines(lines).withColumnRenamed("score", "rank")
    return spark.read.parquet(path).select("title", "rank", "links")
