"""Converged ranks that follow the link graph from date to date without being computed anew.

Beside each rank lies its residual: how far the update rule would still move
it.  When pages change their links, only the titles that they linked or now
link to get new residuals.  These are added to the ranks and passed on along
the links, from titles whose residual still matters, until none does.

Residuals are stored with the ranks, so whatever is left of them is never
forgotten and errors don't add up over many updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.timestamps import parse_cutoff
from linkrank.operators import rank as rk
from linkrank.operators import snapshot as snap
from linkrank.operators.revisions import latest_revision, valid_revisions
from linkrank.session import new_output_dir
from linkrank.sources import files
from linkrank.sources.tables import read_revisions


def store_ranks(spark: SparkSession, revisions: DataFrame, as_of: str, state: str, eps: float = 1e-6) -> None:
    """Write the newest revisions, the link graph and the converged ranks at a cutoff below ``state``."""
    files.require_new(spark, state)
    latest_revision(valid_revisions(revisions, as_of)).write.parquet(f"{state}/latest")
    snap.snapshot_detail(spark.read.parquet(f"{state}/latest")).select("title", "links").write.parquet(f"{state}/pages")
    pages = spark.read.parquet(f"{state}/pages")
    ranks, _ = rk.until_converged(pages, eps, stored=True)
    ranks.select("title", "rank", "residual").write.parquet(f"{state}/ranks")


def changed_residuals(old: DataFrame, new: DataFrame, ranks: DataFrame) -> DataFrame:
    """(title, residual): what changed link lists take from titles and give to them.

    A page without a rank is new and starts with the base rank.
    """
    both = old.select("title", F.col("links").alias("before")).join(new.select("title", F.col("links").alias("now")), "title", "full_outer")
    changed = both.where(~F.col("before").eqNullSafe(F.col("now"))).join(ranks.select("title", "rank"), "title", "left")

    def sent(links: str, sign: float):
        share = F.lit(sign * rk.DAMPING) * F.coalesce("rank", F.lit(rk.BASE)) / F.size(links)
        return F.coalesce(F.transform(links, lambda t: F.struct(t.alias("title"), share.alias("residual"))), F.array())

    # Both lists in one row, so that the long joins above run once.
    return changed.select(F.inline(F.concat(sent("before", -1.0), sent("now", 1.0)))).groupBy("title").agg(F.sum("residual").alias("residual"))


def update_ranks(spark: SparkSession, state: str, newer: DataFrame, next_state: str, eps: float = 1e-6) -> int:
    """Apply newer revisions to a stored state and store the result; returns how many ranks were passed on.

    Every rank ends within relative ``eps`` of its fixed point: that holds if
    no residual is above eps times the base rank.
    """
    files.require_new(spark, next_state)
    columns = ["article_id", "rev_id", "title", "ts", "main"]
    known = spark.read.parquet(f"{state}/latest").select(*columns)
    latest_revision(known.union(latest_revision(valid_revisions(newer)).select(*columns))).write.parquet(f"{next_state}/latest")
    snap.snapshot_detail(spark.read.parquet(f"{next_state}/latest")).select("title", "links").write.parquet(f"{next_state}/pages")
    old, pages, ranks = (spark.read.parquet(p) for p in (f"{state}/pages", f"{next_state}/pages", f"{state}/ranks"))

    start = snap.vertices(pages).join(ranks, "title", "left").join(changed_residuals(old, pages, ranks).withColumnRenamed("residual", "change"), "title", "left")
    residual = F.coalesce("residual", F.lit(0.0)) + F.coalesce("change", F.lit(0.0))
    numbered, links = rk.number_links(pages, start.select("title", F.coalesce("rank", F.lit(rk.BASE)).alias("rank"), residual.alias("residual")))
    now, _, passed = rk.settle(links, numbered.select("id", "rank", "residual"), eps)
    numbered.select("id", "title").join(now.select("id", "rank", "residual").hint("shuffle_hash"), "id").drop("id").write.parquet(f"{next_state}/ranks")
    links.unpersist()
    rk.drop_stage(numbered)
    rk.drop_stage(now)
    return passed


def rank_update(
    spark: SparkSession,
    data_dir: str,
    date_from: str = "2008-12-01T00:00:00Z",
    date_to: str = "2009-01-01T00:00:00Z",
    out_dir: str | None = None,
) -> DataFrame:
    """Store converged ranks at one date and bring them to a later one by the links that changed.

    ``<out>/from`` and ``<out>/to`` hold the two states; the second is the
    start of the next update.
    """
    a, b = parse_cutoff(date_from), parse_cutoff(date_to)
    if not a.when < b.when:
        raise ValueError("date_from must be before date_to")
    out = out_dir or new_output_dir(spark, "rank_update")
    revisions = read_revisions(spark, data_dir)
    store_ranks(spark, revisions, date_from, f"{out}/from")
    # The raw text orders like the time, so the scan can skip older rows.
    newer = valid_revisions(revisions.where(F.col("ts_text") > F.lit(a.text)), b).where(F.col("ts") > a.literal).drop("ts")
    update_ranks(spark, f"{out}/from", newer, f"{out}/to")
    return spark.read.parquet(f"{out}/to/ranks").select("title", "rank")
