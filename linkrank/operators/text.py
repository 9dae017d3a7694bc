"""Word counting over page text.

Tokens are maximal runs of characters other than space, tab, line feed,
carriage return and form feed.  Counting is an explode followed by a
grouped count; Spark sums partially inside every map task before the
shuffle, so a word that makes up a large share of all tokens costs one row
per task in the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.text import WORD_PATTERN, fold_case, tokens


def strip_patterns(text: Column, patterns: Sequence[str]) -> Column:
    """Delete every match of each pattern, in order, from the text.

    Each pattern applies to the result of the previous one, so a deletion
    can join neighbours into a new match for a later pattern.  The patterns
    are one array constant, so a long list does not deepen the plan.
    """
    if not patterns:
        return text
    listed = F.array(*[F.lit(p) for p in patterns])
    return F.aggregate(listed, text, lambda out, p: F.regexp_replace(out, p, F.lit("")))


def ordered_patterns(patterns: DataFrame) -> list[str]:
    """Distinct patterns in pattern_id order (a repeat keeps its first place).

    The pattern table is a side file that does not grow with the text; it
    is read once and becomes a constant in the plan.
    """
    first = patterns.groupBy("pattern").agg(F.min("pattern_id").alias("pid"))
    return [r["pattern"] for r in first.orderBy("pid").collect()]


def token_rows(lines: DataFrame, text: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """One row per token: keep columns, pos (1-based in its line) and word."""
    text = F.col("text") if text is None else text
    return lines.select(*keep, F.posexplode(tokens(text)).alias("pos", "word")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("pos"), "word"
    )


def word_counts(lines: DataFrame, text: Column | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, word, n) over the tokens of the text column."""
    text = F.col("text") if text is None else text
    words = lines.select(*keys, F.explode(tokens(text)).alias("word"))
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def line_totals(lines: DataFrame) -> DataFrame:
    """One row: n_words, n_lines, n_empty (rows without any token)."""
    n = F.size(tokens("text"))
    return lines.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("n_words"),
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum((n == 0).cast("long")), F.lit(0)).cast("long").alias("n_empty"),
    )


def running_word_total(lines: DataFrame, order_col: str = "line_id") -> DataFrame:
    """Tokens per line and their running total in ``order_col`` order.

    Lines are range-partitioned on the order column, so each task holds one
    contiguous range.  Per-range totals (one row per partition) give every
    range its starting offset; the running sum inside a range is a window
    over that range alone.  No task ever sees all rows.
    """
    from linkrank.operators.rank import materialize

    counted = lines.select(order_col, F.size(tokens("text")).cast("long").alias("n_words"))
    ranged = materialize(
        counted.repartitionByRange(order_col).withColumn("part", F.spark_partition_id())
    )
    totals = ranged.groupBy("part").agg(F.sum("n_words").alias("part_words"))
    offsets = totals.select(
        "part",
        (F.sum("part_words").over(Window.orderBy("part")) - F.col("part_words")).alias("offset"),
    )
    within = Window.partitionBy("part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(F.broadcast(offsets), "part").select(
        order_col,
        "n_words",
        (F.col("offset") + F.sum("n_words").over(within)).alias("running_words"),
    )


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """The k most frequent words, ties by word, numbered from 1."""
    from linkrank.operators.snapshot import top_by

    return top_by(counts, k, [F.col("n").desc(), F.col("word").asc()], ["word", "n"])


def top_words_per_key(counts: DataFrame, key: str, k: int) -> DataFrame:
    """The k most frequent words of every key value.

    A row_number filter over a window lets Spark keep only the top k rows
    per key inside every map task before the shuffle, so a key with very
    many distinct words does not move them all.
    """
    w = Window.partitionBy(key).orderBy(F.col("n").desc(), F.col("word").asc())
    ranked = counts.withColumn("position", F.row_number().over(w))
    return ranked.where(F.col("position") <= k).select(key, F.col("position").cast("int"), "word", "n")


def approx_top_words(words: DataFrame, k: int, capacity: int = 10_000) -> DataFrame:
    """Approximate top k words in one pass, from sketches of at most ``capacity`` words."""
    top = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(capacity)})").alias("top"))
    found = top.select(F.explode("top").alias("t")).select(F.col("t.item").alias("word"), F.col("t.count").alias("n_est"))
    return found.orderBy(F.col("n_est").desc(), F.col("word").asc())


def tokenize(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per token (``word``) of the text column."""
    return lines.select(F.explode(tokens(F.col(text_col))).alias("word"))


def word_count(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Token frequencies: (word, n)."""
    return word_counts(lines, F.col(text_col))


def word_count_filtered(
    lines: DataFrame, ignore_case: bool = False, patterns: Sequence[str] = (), text_col: str = "text"
) -> DataFrame:
    """Token frequencies after optional lower-casing and deletion of pattern matches."""
    text = F.col(text_col)
    if ignore_case:
        text = fold_case(text)
    return word_counts(lines, strip_patterns(text, patterns))


def line_keys(records: DataFrame, text_col: str = "text") -> DataFrame:
    """The leading key of every non-empty line of every record (``key``)."""
    from linkrank.sources.records import line_key, record_lines

    lines = records.select(F.explode(record_lines(F.col(text_col))).alias("line"))
    return lines.select(line_key(F.col("line")).alias("key"))


def line_key_count(records: DataFrame, text_col: str = "text") -> DataFrame:
    """Lines per leading key: (key, n)."""
    return line_keys(records, text_col).groupBy("key").agg(F.count(F.lit(1)).alias("n"))


def record_stats(records: DataFrame, text_col: str = "text") -> DataFrame:
    """One row: n_records, n_lines (non-empty) and n_bytes (UTF-8) of the records."""
    from linkrank.sources.records import record_lines

    return records.agg(
        F.count(F.lit(1)).alias("n_records"),
        F.coalesce(F.sum(F.size(record_lines(F.col(text_col)))), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0)).cast("long").alias("n_bytes"),
    )


def total_words(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """One row: the number of tokens (``n_words``)."""
    return lines.agg(F.coalesce(F.sum(F.size(tokens(F.col(text_col)))), F.lit(0)).cast("long").alias("n_words"))
