"""Multi-line revision records: cutting text into records and typing them.

A record is a group of lines; line 0 is
``REVISION <article_id> <rev_id> <title> <timestamp> <editor> <editor_id>``,
lines 1 and 2 are ignored and line 3 is the link line.  Dump files separate
records by a blank line, tagged blobs by three tabs.  Cutting happens inside
each row with ``split`` + ``posexplode``, so a record never crosses a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.timestamps import parse_ts

# Record separators: a blank line in dumps, three tabs in tagged blobs.
BLANK_LINE = "\n\n"
THREE_TABS = "\t\t\t"

# Reject reasons, in the order they are checked.
REASONS = ("short", "bad_id", "no_title", "bad_ts")

_LONG = r"^[+-]?[0-9]+$"


def record_array(body: Column, sep: str = BLANK_LINE, strip: bool = True) -> Column:
    """The records of a body as an array, empties skipped; ``strip`` removes leading line feeds first."""
    pieces = F.split(body, _regex_literal(sep))
    if strip:
        pieces = F.transform(pieces, lambda p: F.regexp_replace(p, r"^\n+", ""))
    return F.filter(pieces, lambda p: p != "")


def cut_records(df: DataFrame, id_col: str, body_col: str = "body", sep: str = BLANK_LINE, strip: bool = True) -> DataFrame:
    """One row per record: (id_col, record_no, record), record_no counting from 1.

    The cut happens inside each row, so a record never crosses a task and
    no window or shuffle is needed to number records.
    """
    return df.select(
        F.col(id_col), F.posexplode(record_array(F.col(body_col), sep, strip)).alias("pos", "record")
    ).select(id_col, (F.col("pos") + 1).alias("record_no"), "record")


def record_lines(record: Column) -> Column:
    """Non-empty lines of a record, in order."""
    return F.filter(F.split(record, "\n"), lambda ln: ln != "")


def line_key(line: Column) -> Column:
    """Text before the first space, or the whole line; a tab does not end the key."""
    return F.substring_index(line, " ", 1)


def _regex_literal(sep: str) -> str:
    return "".join("\\t" if ch == "\t" else "\\n" if ch == "\n" else ch for ch in sep)


def _long_or_null(c: Column) -> Column:
    return F.when(c.rlike(_LONG), c.try_cast("long"))


def record_fields(records: DataFrame) -> DataFrame:
    """Add the positional fields of each record and the first failing check.

    Adds article_id, rev_id, title, ts_text, ts, main, n_lines and reason
    (NULL for a record that becomes a valid revision).
    """
    lines = F.split(F.col("record"), "\n")
    head = F.split(F.get(lines, 0), " ")
    art_text = F.get(head, 1)
    rev_text = F.get(head, 2)
    title = F.get(head, 3)
    ts_text = F.get(head, 4)
    out = records.select(
        "*",
        F.size(lines).alias("n_lines"),
        _long_or_null(art_text).alias("article_id"),
        _long_or_null(rev_text).alias("rev_id"),
        title.alias("title"),
        ts_text.alias("ts_text"),
        parse_ts(ts_text).alias("ts"),
        F.get(lines, 3).alias("main"),
    )
    reason = (
        F.when(F.col("n_lines") < 4, F.lit("short"))
        .when(F.col("article_id").isNull() | F.col("rev_id").isNull(), F.lit("bad_id"))
        .when(F.col("title").isNull() | (F.col("title") == ""), F.lit("no_title"))
        .when(F.col("ts").isNull(), F.lit("bad_ts"))
    )
    return out.withColumn("reason", reason)


def parse_records(records: DataFrame, id_col: str) -> DataFrame:
    """Kept records as typed revision rows; ts is NULL when the time is invalid.

    A record is kept when it has at least four lines, numeric article and
    revision ids and a non-empty title.
    """
    typed = record_fields(records)
    return typed.where(
        (F.col("reason").isNull()) | (F.col("reason") == "bad_ts")
    ).select(id_col, "article_id", "rev_id", "title", "ts_text", "ts", "main")


def record_rejects(records: DataFrame, id_col: str) -> DataFrame:
    """Records that cannot become valid revisions, with the first failing reason."""
    return record_fields(records).where(F.col("reason").isNotNull()).select(
        id_col, "record", "reason"
    )


def parse_dump(chunks: DataFrame) -> DataFrame:
    """Typed revision rows of dump chunks (chunk_id, article_id, rev_id, ...)."""
    return parse_records(cut_records(chunks, "chunk_id"), "chunk_id")


def parse_tagged(blobs: DataFrame) -> DataFrame:
    """Typed revision rows of tab-separated blobs (blob_id, article_id, ...)."""
    return parse_records(cut_records(blobs, "blob_id", sep=THREE_TABS), "blob_id")


def dump_as_revisions(chunks: DataFrame) -> DataFrame:
    """Dump records in the column layout of the revisions table.

    Editor fields are not carried and ingested_at is unknown, so both are
    NULL; the ranking path never reads them.
    """
    parsed = parse_dump(chunks)
    return parsed.select(
        "rev_id",
        "article_id",
        "title",
        "ts_text",
        F.lit(None).cast("string").alias("editor"),
        F.lit(None).cast("long").alias("editor_id"),
        "main",
        F.lit(None).cast("timestamp_ntz").alias("ingested_at"),
    )


def records_as_revisions(records: DataFrame, text_col: str = "text") -> DataFrame:
    """Records read from files (one row each) in the column layout of the revisions table."""
    rows = records.select(F.monotonically_increasing_id().alias("record_id"), F.col(text_col).alias("record"))
    parsed = parse_records(rows, "record_id")
    return parsed.select(
        "rev_id",
        "article_id",
        "title",
        "ts_text",
        F.lit(None).cast("string").alias("editor"),
        F.lit(None).cast("long").alias("editor_id"),
        "main",
        F.lit(None).cast("timestamp_ntz").alias("ingested_at"),
    )
