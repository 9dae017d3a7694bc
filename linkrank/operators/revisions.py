"""Revision history operators: validity, copies, latest revision as of a date.

The revisions table is the largest input.  Cutoff filters are applied to the
raw time text first (``ts_text <= cutoff``), which Parquet can push into the
scan; for valid times text order equals time order, so the exact filter on
the parsed time that follows removes nothing extra.  Picking the newest
revision per article is a max over a struct, which Spark aggregates
partially before the shuffle, so an article holding a large share of all
edits costs one row per map task in the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import link_tokens, clean_links
from linkrank.functions.timestamps import Cutoff, parse_cutoff, parse_ts, ts_fault

REVISION_COLUMNS = ["rev_id", "article_id", "title", "ts", "editor", "editor_id", "main", "ingested_at"]
LATEST_COLUMNS = ["article_id", "rev_id", "title", "ts", "main"]


def _cutoff(as_of: str | Cutoff | None) -> Cutoff | None:
    if as_of is None or isinstance(as_of, Cutoff):
        return as_of
    return parse_cutoff(as_of)


def valid_revisions(revisions: DataFrame, upto: str | Cutoff | None = None) -> DataFrame:
    """Rows whose time is valid, with the parsed ``ts``; at or before ``upto`` if given."""
    upto = _cutoff(upto)
    df = revisions
    if upto is not None:
        df = df.where(F.col("ts_text") <= F.lit(upto.text))
    df = df.withColumn("ts", parse_ts("ts_text")).where(F.col("ts").isNotNull())
    if upto is not None:
        df = df.where(F.col("ts") <= upto.literal)
    return df


def distinct_revisions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per rev_id: the copy that arrived first (smallest ingested_at)."""
    rest = [c for c in columns if c not in ("rev_id", "ingested_at")]
    first = F.min(F.struct("ingested_at", *rest)).alias("r")
    out = df.groupBy("rev_id").agg(first)
    return out.select("rev_id", *[F.col(f"r.{c}").alias(c) for c in ["ingested_at", *rest]]).select(*columns)


def revisions_as_of(revisions: DataFrame, as_of: str) -> DataFrame:
    """Valid revisions at or before the cutoff, one row per rev_id."""
    cut = parse_cutoff(as_of)
    return distinct_revisions(valid_revisions(revisions, cut), REVISION_COLUMNS)


def latest_revision(valid: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Newest revision per article (greatest ts, then rev_id) among valid rows."""
    best = F.max(F.struct("ts", "rev_id", "title", "main")).alias("w")
    out = valid.groupBy(*keys, "article_id").agg(best)
    return out.select(*keys, "article_id", "w.rev_id", "w.title", "w.ts", "w.main")


def latest_revision_as_of(revisions: DataFrame, as_of: str) -> DataFrame:
    """Each article's newest valid revision at the cutoff; copies count once."""
    return latest_revision(valid_revisions(revisions, parse_cutoff(as_of)))


def latest_at_cutoffs(revisions: DataFrame, cutoffs: Sequence[str]) -> DataFrame:
    """Newest revision per (cutoff, article) for several cutoffs in one pass.

    Each revision is first reduced within the interval between consecutive
    cutoffs it falls in, then the interval winners are carried forward to
    every later cutoff and reduced again.  The first reduction shrinks the
    history to at most one row per article and interval before anything is
    repeated, so the table is never multiplied by the number of cutoffs.
    """
    cuts = sorted({parse_cutoff(c) for c in cutoffs}, key=lambda c: c.when)
    if not cuts:
        raise ValueError("at least one cutoff is needed")
    valid = valid_revisions(revisions, cuts[-1])
    slot = F.lit(len(cuts) - 1)
    for i in range(len(cuts) - 2, -1, -1):
        slot = F.when(F.col("ts") <= cuts[i].literal, F.lit(i)).otherwise(slot)
    per_slot = valid.withColumn("slot", slot).groupBy("article_id", "slot").agg(
        F.max(F.struct("ts", "rev_id", "title", "main")).alias("w")
    )
    spread = per_slot.select(
        "article_id", "w", F.explode(F.sequence(F.col("slot"), F.lit(len(cuts) - 1))).alias("k")
    )
    best = spread.groupBy("k", "article_id").agg(F.max("w").alias("w"))
    cutoff_col = F.element_at(F.array(*[c.literal for c in cuts]), F.col("k") + 1)
    return best.select(
        cutoff_col.alias("cutoff"), "article_id", "w.rev_id", "w.title", "w.ts", "w.main"
    )


def invalid_timestamp_revisions(revisions: DataFrame) -> DataFrame:
    """One row per rev_id whose time is invalid, with the kind of fault."""
    bad = revisions.withColumn("reason", ts_fault("ts_text")).where(F.col("reason").isNotNull())
    cols = ["rev_id", "article_id", "title", "ts_text", "reason", "ingested_at"]
    return distinct_revisions(bad, cols).drop("ingested_at")


def revision_links(revisions: DataFrame) -> DataFrame:
    """Raw and cleaned outlinks of every distinct revision, whatever its time."""
    once = distinct_revisions(revisions, ["rev_id", "article_id", "title", "main", "ingested_at"])
    raw = link_tokens("main")
    return once.select(
        "rev_id",
        "article_id",
        "title",
        raw.alias("raw_links"),
        clean_links(raw, F.col("title")).alias("links"),
        F.size(raw).alias("n_raw"),
    )


def late_revisions(revisions: DataFrame, min_delay_seconds: int = 86400) -> DataFrame:
    """Valid revisions whose first delivery came more than a day after their time."""
    valid = valid_revisions(revisions)
    first = valid.groupBy("rev_id").agg(
        F.min(F.struct("ingested_at", "article_id", "ts")).alias("r")
    )
    out = first.select(
        "rev_id",
        F.col("r.article_id").alias("article_id"),
        F.col("r.ts").alias("ts"),
        F.col("r.ingested_at").alias("first_ingested_at"),
    ).withColumn(
        "delay_seconds", F.expr("cast(cast(first_ingested_at - ts as interval second) as bigint)")
    )
    return out.where(F.col("delay_seconds") > min_delay_seconds)


def title_history(revisions: DataFrame) -> DataFrame:
    """Titles each article carried, with first and last valid time and revision count."""
    once = valid_revisions(revisions).select("rev_id", "article_id", "title", "ts").dropDuplicates(["rev_id"])
    return once.groupBy("article_id", "title").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_revisions"),
    )


def revisions_per_article(revisions: DataFrame) -> DataFrame:
    """Revision, valid and copy counts, history span and title count per article."""
    per_rev = revisions.select(
        "article_id", "rev_id", "title", parse_ts("ts_text").alias("ts")
    )
    by_rev = per_rev.groupBy("article_id", "rev_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("ts").alias("ts"), F.collect_set("title").alias("titles")
    )
    return by_rev.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("n_revisions"),
        F.count("ts").alias("n_valid"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        # Names of one page are few, so they fit a row.
        F.size(F.array_distinct(F.flatten(F.collect_set("titles")))).cast("long").alias("n_titles"),
        (F.sum("rows") - F.count(F.lit(1))).alias("n_copies"),
    )


def editor_activity(revisions: DataFrame) -> DataFrame:
    """Distinct revisions and articles per editor, and whether it is anonymous."""
    rows = revisions.where(F.col("editor").isNotNull()).select("editor", "editor_id", "rev_id", "article_id")
    per_rev = rows.groupBy("editor", "rev_id").agg(
        F.max("article_id").alias("article_id"), F.max("editor_id").alias("editor_id")
    )
    return per_rev.groupBy("editor").agg(
        F.count(F.lit(1)).alias("n_revisions"),
        F.count_distinct("article_id").alias("n_articles"),
        F.max("editor_id").isNull().alias("anonymous"),
    )


def yearly_revision_counts(revisions: DataFrame) -> DataFrame:
    """Distinct valid revisions, articles and editors per calendar year."""
    once = valid_revisions(revisions).select("rev_id", "article_id", "editor", "ts").dropDuplicates(["rev_id"])
    return once.groupBy(F.year("ts").alias("year")).agg(
        F.count(F.lit(1)).alias("n_revisions"),
        F.count_distinct("article_id").alias("n_articles"),
        F.count_distinct("editor").alias("n_editors"),
    )


def shared_titles(revisions: DataFrame, as_of: str) -> DataFrame:
    """Titles held by several articles' latest revisions, marking the one kept."""
    latest = latest_revision_as_of(revisions, as_of)
    claims = latest.groupBy("title").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("ts", "rev_id")).alias("top")
    ).where(F.col("n") > 1)
    return latest.join(claims, "title").select(
        "title",
        "article_id",
        "rev_id",
        "ts",
        ((F.col("ts") == F.col("top.ts")) & (F.col("rev_id") == F.col("top.rev_id"))).alias("kept"),
    )


def parse_revisions(records: DataFrame, text_col: str = "text") -> DataFrame:
    """Revision records (multi-line text) as typed rows: article_id, rev_id, title, ts_text, ts, main.

    Records lacking four lines, numeric ids or a title are dropped; ts is
    NULL for an invalid time.
    """
    from linkrank.sources.records import parse_records

    rows = records.select(F.monotonically_increasing_id().alias("record_id"), F.col(text_col).alias("record"))
    return parse_records(rows, "record_id").drop("record_id")


def drop_invalid_timestamps(revisions: DataFrame) -> DataFrame:
    """Keep revisions whose time is valid, adding the parsed ``ts`` if absent."""
    if "ts" in revisions.columns:
        return revisions.where(F.col("ts").isNotNull())
    return valid_revisions(revisions)


def extract_links(pages: DataFrame, main_col: str = "main") -> DataFrame:
    """Add ``links``: the tokens of the link line in order, tag and empty tokens removed."""
    return pages.withColumn("links", link_tokens(main_col))


def dedupe_links(pages: DataFrame) -> DataFrame:
    """Collapse repeated links into a sorted set."""
    return pages.withColumn("links", F.array_sort(F.array_distinct("links")))


def drop_self_links(pages: DataFrame) -> DataFrame:
    """Remove links to the page's own title."""
    return pages.withColumn("links", F.array_remove("links", F.col("title")))
