"""Adjacency text: one ``title<TAB>MAIN l1 l2 ...`` line per page.

Saved link graphs are read back into one row per page with its link set and
written out again in a canonical form that reads back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import clean_links, link_tokens


def split_first(c: Column, sep: str) -> tuple[Column, Column]:
    """(text before the first sep, text after it); both NULL when sep is absent."""
    pos = F.instr(c, sep)
    found = pos > 0
    before = F.when(found, F.substr(c, F.lit(1), pos - 1))
    after = F.when(found, F.substr(c, pos + F.lit(len(sep))))
    return before, after


def parse_adjacency_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per valid title: (title, links, n_lines).

    A line splits at its first tab into title and link text; lines without a
    tab or with an empty title are ignored and identical lines count once.
    The link text loses its tag, empty tokens and the title itself; a title
    on several lines gets the union of their links.
    """
    distinct_lines = lines.select(F.col(line_col).alias("line")).where(F.col("line").isNotNull()).distinct()
    t2, r2 = split_first(F.col("line"), "\t")
    parsed = distinct_lines.select(t2.alias("title"), r2.alias("rest")).where(
        F.col("title").isNotNull() & (F.col("title") != "")
    )
    per_line = parsed.select("title", link_tokens("rest").alias("raw"))
    return per_line.groupBy("title").agg(
        clean_links(F.flatten(F.collect_list("raw")), F.col("title")).alias("links"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def adjacency_line(title: Column | str, links: Column | str) -> Column:
    """Canonical line: title, tab, ``MAIN``, a space, links joined by spaces."""
    t = F.col(title) if isinstance(title, str) else title
    ln = F.col(links) if isinstance(links, str) else links
    return F.concat(t, F.lit("\tMAIN "), F.array_join(F.coalesce(ln, F.array().cast("array<string>")), " "))


def write_lines(df: DataFrame, path: str, line_col: str = "line") -> None:
    """Write one text line per row into a new folder; fails if it exists."""
    df.select(F.col(line_col).alias("value")).write.mode("errorifexists").text(path)


def write_adjacency(pages: DataFrame, path: str) -> None:
    """Write (title, links) pages as canonical adjacency lines."""
    write_lines(pages.select(adjacency_line("title", "links").alias("line")), path)


def read_lines(spark, path: str) -> DataFrame:
    """Read text lines written by write_lines as a ``line`` column."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def read_adjacency(spark, path: str) -> DataFrame:
    """Load adjacency text files as one row per page: (title, links, n_lines)."""
    return parse_adjacency_lines(read_lines(spark, path))
