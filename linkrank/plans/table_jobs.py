"""Tables kept up to date by merges: revisions by id, snapshots by title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import clean_links, link_tokens
from linkrank.functions.timestamps import parse_cutoff
from linkrank.operators import snapshot as snap
from linkrank.operators.rank import materialize
from linkrank.operators.revisions import latest_revision, valid_revisions
from linkrank.session import new_output_dir
from linkrank.sources.keyed_table import BUCKET, N_BUCKETS, KeyedTables, bucket_of, keep_greatest, merge_keyed, read_keyed
from linkrank.sources.tables import read_revisions

DELIVERED = ["article_id", "title", "ts_text", "editor", "editor_id", "main"]
LATEST_COLUMNS = ["article_id", "rev_id", "title", "ts", "main"]


def _merge_deliveries(both: DataFrame) -> DataFrame:
    """Resolve stored revisions (``_new`` false) with incoming arrivals (``_new`` true).

    Stored rows hold the first delivery's columns, the first and last
    arrival times counted so far and the delivery count.  Incoming rows are
    one per (rev_id, arrival time) with the number of identical copies.
    Deliveries are applied in arrival order, so only arrivals later than a
    revision's last counted one are new: merging the same rows again adds
    nothing, and each revision keeps constant-size state however many
    copies it has.  The incoming side is joined on rev_id and summed with
    partial aggregation, so a revision delivered very many times does not
    land in one task.
    """
    for name, kind in (("first_ingested_at", "timestamp_ntz"), ("last_ingested_at", "timestamp_ntz"), ("n_deliveries", "long")):
        if name not in both.columns:
            both = both.withColumn(name, F.lit(None).cast(kind))
    stored = both.where(~F.col("_new")).select(
        "rev_id", *DELIVERED, "first_ingested_at", "last_ingested_at", "n_deliveries", BUCKET
    )
    arrivals = both.where(F.col("_new")).select("rev_id", "ingested_at", "copies", *DELIVERED, BUCKET)
    marks = stored.select("rev_id", F.col("last_ingested_at").alias("mark"))
    later = arrivals.join(marks, "rev_id", "left").where(
        F.col("mark").isNull() | (F.col("ingested_at") > F.col("mark"))
    )
    added = later.groupBy("rev_id", BUCKET).agg(
        F.min(F.struct("ingested_at", *DELIVERED)).alias("f"),
        F.max("ingested_at").alias("new_last"),
        F.sum("copies").alias("new_n"),
    )
    joined = stored.join(added, ["rev_id", BUCKET], "full_outer")
    have = F.col("first_ingested_at").isNotNull()
    return joined.select(
        "rev_id",
        *[F.when(have, F.col(c)).otherwise(F.col(f"f.{c}")).alias(c) for c in DELIVERED],
        F.when(have, F.col("first_ingested_at")).otherwise(F.col("f.ingested_at")).alias("first_ingested_at"),
        F.greatest("last_ingested_at", "new_last").alias("last_ingested_at"),
        (F.coalesce("n_deliveries", F.lit(0)) + F.coalesce("new_n", F.lit(0))).cast("long").alias("n_deliveries"),
        BUCKET,
    )


def upsert_revisions(spark: SparkSession, table: str, deliveries: DataFrame) -> None:
    """Merge delivered revision rows, in arrival order, into a table keyed by rev_id.

    The first arrival of a revision supplies its columns; later arrivals
    only add to its delivery count.
    """
    arrivals = deliveries.groupBy("rev_id", "ingested_at").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct(*DELIVERED)).alias("v")
    )
    updates = arrivals.select("rev_id", "ingested_at", "copies", *[F.col(f"v.{c}").alias(c) for c in DELIVERED])
    merge_keyed(spark, table, updates, ["rev_id"], _merge_deliveries, N_BUCKETS)


def read_revision_table(spark: SparkSession, table: str) -> DataFrame:
    t = read_keyed(spark, table)
    return t.select("rev_id", *DELIVERED, "first_ingested_at", "n_deliveries")


def revisions_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge all delivered revisions into a table keyed by rev_id; returns the table."""
    table = f"{out_dir or new_output_dir(spark, 'revisions_upsert')}/revisions"
    upsert_revisions(spark, table, read_revisions(spark, data_dir))
    return read_revision_table(spark, table)


def store_snapshot(spark: SparkSession, revisions: DataFrame, as_of: str, state_dir: str) -> None:
    """Write the stored state at a cutoff: latest revision per article, pages by title."""
    latest = materialize(latest_revision(valid_revisions(revisions, parse_cutoff(as_of))))
    tables = KeyedTables(spark, state_dir)
    tables.replace("latest", latest.withColumn(BUCKET, bucket_of(["article_id"], N_BUCKETS)))
    pages = snap.snapshot_detail(latest).select("title", "article_id", "rev_id", "ts", "links")
    tables.replace("snapshot", pages.withColumn(BUCKET, bucket_of(["title"], N_BUCKETS)))
    tables.publish()


def advance_snapshot(spark: SparkSession, state_dir: str, new_revisions: DataFrame) -> None:
    """Apply newer revisions to a stored snapshot, touching only what they change.

    Articles with a newer revision get their latest row replaced; every title
    such an article held before or holds now is re-decided among all
    articles now claiming it (a rename frees the old title), and only those
    titles' rows of the snapshot are rewritten.  Both tables change at once.
    """
    tables = KeyedTables(spark, state_dir)
    incoming = latest_revision(valid_revisions(new_revisions))
    before = tables.read("latest").join(incoming.select("article_id"), "article_id", "left_semi")
    resolve = keep_greatest(["ts", "rev_id"], ["article_id"], LATEST_COLUMNS)
    merged = tables.merge("latest", incoming, ["article_id"], resolve, N_BUCKETS)
    changed = merged.join(incoming.select("article_id", "rev_id"), ["article_id", "rev_id"], "left_semi")
    affected = (
        changed.select("title")
        .unionByName(before.join(changed.select("article_id"), "article_id", "left_semi").select("title"))
        .distinct()
    )
    claims = tables.read("latest").join(affected, "title", "left_semi")
    winners = claims.groupBy("title").agg(F.max(F.struct("ts", "rev_id", "article_id", "main")).alias("w"))
    fresh = winners.select(
        "title",
        F.col("w.article_id").alias("article_id"),
        F.col("w.rev_id").alias("rev_id"),
        F.col("w.ts").alias("ts"),
        clean_links(link_tokens("w.main"), F.col("title")).alias("links"),
        F.lit(False).alias("_gone"),
    )
    gone = affected.join(fresh.select("title"), "title", "left_anti").select(
        "title",
        F.lit(None).cast("long").alias("article_id"),
        F.lit(None).cast("long").alias("rev_id"),
        F.lit(None).cast("timestamp_ntz").alias("ts"),
        F.lit(None).cast("array<string>").alias("links"),
        F.lit(True).alias("_gone"),
    )

    def replace(both: DataFrame) -> DataFrame:
        cols = ["title", "article_id", "rev_id", "ts", "links"]
        pick = F.max(F.struct(F.col("_new"), F.coalesce("_gone", F.lit(False)).alias("gone"), *cols)).alias("w")
        out = both.groupBy("title", BUCKET).agg(pick).where(~F.col("w.gone"))
        return out.select(*[F.col(f"w.{c}").alias(c) for c in cols], BUCKET)

    tables.merge("snapshot", fresh.unionByName(gone), ["title"], replace, N_BUCKETS)
    tables.publish()


def incremental_snapshot_merge(
    spark: SparkSession,
    data_dir: str,
    date_from: str = "2007-01-01T00:00:00Z",
    date_to: str = "2009-01-01T00:00:00Z",
    out_dir: str | None = None,
) -> DataFrame:
    """Store the snapshot at date_from, then move it to date_to with the revisions in between."""
    a, b = parse_cutoff(date_from), parse_cutoff(date_to)
    if not a.when < b.when:
        raise ValueError("date_from must be before date_to")
    state_dir = out_dir or new_output_dir(spark, "snapshot_state")
    revisions = read_revisions(spark, data_dir)
    store_snapshot(spark, revisions, date_from, state_dir)
    # The raw text orders like the time, so the scan can skip older rows.
    later = revisions.where(F.col("ts_text") > F.lit(a.text))
    between = valid_revisions(later, b).where(F.col("ts") > a.literal).drop("ts")
    advance_snapshot(spark, state_dir, between)
    return KeyedTables(spark, state_dir).read("snapshot").select("title", "article_id", "links")
