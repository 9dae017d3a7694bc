"""What changed from one revision to the next.

Comparing a revision with the one before it needs an article's revisions in
order.  An article can hold a large share of all edits, so its history is
cut into calendar months: each month is a unit of its own and gets from
earlier months only what it needs, the last revision or the number of revisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.text import clean_links, link_tokens
from linkrank.operators.revisions import distinct_revisions, valid_revisions


def month_number(ts: str):
    """Calendar months since year 0."""
    return F.year(ts) * 12 + F.month(ts) - 1


def link_history(revisions: DataFrame) -> DataFrame:
    """One row for each unbroken presence of a link in an article.

    (article_id, target, added_at, added_rev, removed_at): the first revision
    that has the link, and the time of the next one that lacks it, null if there
    is none.  Of revisions with equal times the greatest rev_id counts.
    """
    newest = valid_revisions(revisions).groupBy("article_id", "ts").agg(F.max(F.struct("rev_id", "title", "main")).alias("r"))
    states = newest.select(
        "article_id",
        month_number("ts").alias("month"),
        "ts",
        F.col("r.rev_id").alias("rev_id"),
        clean_links(link_tokens("r.main"), F.col("r.title")).alias("links"),
        F.lit(False).alias("carried"),
    )
    # The last revision of a month also opens the article's next month.
    last = states.groupBy("article_id", "month").agg(F.max(F.struct("ts", "rev_id", "links")).alias("r"))
    following = F.lead("month").over(Window.partitionBy("article_id").orderBy("month"))
    carried = last.withColumn("month", following).where("month is not null").select("article_id", "month", "r.*", F.lit(True).alias("carried"))
    before = F.lag("links").over(Window.partitionBy("article_id", "month").orderBy("ts"))
    steps = states.unionByName(carried).withColumn("before", F.coalesce(before, F.array().cast("array<string>"))).where(~F.col("carried"))

    def marked(links, added: bool):
        return F.transform(links, lambda t: F.struct(t.alias("target"), F.lit(added).alias("added")))

    changes = F.concat(marked(F.array_except("links", "before"), True), marked(F.array_except("before", "links"), False))
    events = steps.select("article_id", "ts", "rev_id", F.inline(changes))
    ended = F.lead("ts").over(Window.partitionBy("article_id", "target").orderBy("ts"))
    return events.withColumn("removed_at", ended).where("added").select(
        "article_id", "target", F.col("ts").alias("added_at"), F.col("rev_id").alias("added_rev"), "removed_at"
    )


def reverted_edits(revisions: DataFrame) -> DataFrame:
    """Revisions that bring an article's links back to an earlier state.

    (article_id, rev_id, ts, editor, restored_rev, n_undone): the latest earlier
    revision with the same set of links, and how many revisions lie between.
    """
    once = distinct_revisions(valid_revisions(revisions), ["rev_id", "article_id", "title", "ts", "editor", "main", "ingested_at"])
    links = clean_links(link_tokens("main"), F.col("title"))
    rows = once.select("article_id", "rev_id", "ts", "editor", month_number("ts").alias("month"), F.sha2(F.array_join(links, " "), 256).alias("links"))
    months = Window.partitionBy("article_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("article_id", "month").agg(F.count("*").alias("n"))
    earlier = counts.select("article_id", "month", F.coalesce(F.sum("n").over(months), F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("article_id", "month").orderBy("ts", "rev_id"))
    numbered = rows.withColumn("within", within).join(earlier, ["article_id", "month"]).withColumn("number", F.col("earlier") + F.col("within"))
    same = Window.partitionBy("article_id", "links").orderBy("number")
    undone = F.col("number") - F.lag("number").over(same) - 1
    return numbered.select(
        "article_id", "rev_id", "ts", "editor", F.lag("rev_id").over(same).alias("restored_rev"), undone.alias("n_undone")
    ).where("n_undone > 0")


def editor_retention(revisions: DataFrame) -> DataFrame:
    """Of the editors who started in a month, how many edit in each later month.

    (cohort, months_later, n_editors, cohort_size), for registered editors.
    """
    edits = valid_revisions(revisions).where("editor_id is not null").select("editor_id", month_number("ts").alias("month"))
    active = edits.groupBy("editor_id").agg(F.collect_set("month").alias("months"))
    started = F.array_min("months")
    later = active.select(started.alias("started"), F.explode("months").alias("month"))
    counts = later.groupBy("started", (F.col("month") - F.col("started")).alias("months_later")).agg(F.count("*").alias("n_editors"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("n_editors"))).over(Window.partitionBy("started"))
    cohort = F.make_date(F.floor(F.col("started") / 12).cast("int"), F.col("started") % 12 + 1, F.lit(1))
    return counts.select(cohort.alias("cohort"), "months_later", "n_editors", size.alias("cohort_size"))


def edit_bursts(edits: DataFrame, hours: int = 24) -> DataFrame:
    """(article_id, started_at, ended_at, n_revisions, n_editors) of each burst of edits.

    ``edits`` has one row per revision (article_id, ts, editor).  A burst is a
    longest run in which each edit comes less than ``hours`` after the one before.
    Months are cut into bursts by themselves; a month's first burst goes on from
    the month before if the gap between them is small enough.
    """
    rows = edits.select("article_id", month_number("ts").alias("month"), "ts", "editor")
    month = Window.partitionBy("article_id", "month").orderBy("ts")

    def apart(now, before):
        return F.coalesce(now >= before + F.make_dt_interval(hours=F.lit(hours)), F.lit(True)).cast("int")

    numbered = rows.withColumn("first", apart(F.col("ts"), F.lag("ts").over(month)))
    numbered = numbered.withColumn("number", F.sum("first").over(month.rowsBetween(Window.unboundedPreceding, 0)))
    parts = numbered.groupBy("article_id", "month", "number").agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"), F.count("*").alias("n"), F.collect_set("editor").alias("editors")
    )
    article = Window.partitionBy("article_id").orderBy("start")
    parts = parts.withColumn("first", apart(F.col("start"), F.lag("end").over(article)))
    parts = parts.withColumn("burst", F.sum("first").over(article.rowsBetween(Window.unboundedPreceding, 0)))
    return parts.groupBy("article_id", "burst").agg(
        F.min("start").alias("started_at"),
        F.max("end").alias("ended_at"),
        F.sum("n").alias("n_revisions"),
        F.size(F.array_distinct(F.flatten(F.collect_list("editors")))).cast("long").alias("n_editors"),
    ).drop("burst")
