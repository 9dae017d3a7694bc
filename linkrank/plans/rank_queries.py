"""Ranking jobs over the revision history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.timestamps import parse_cutoff
from linkrank.operators import page_states
from linkrank.operators import rank as rk
from linkrank.operators import snapshot as snap
from linkrank.plans import DEFAULT_AS_OF, DEFAULT_ROUNDS, STANDARD_CUTOFFS
from linkrank.sources.tables import read_page_states, read_revisions


def _pages(spark: SparkSession, data_dir: str, as_of: str) -> DataFrame:
    parse_cutoff(as_of)
    return snap.link_snapshot(read_revisions(spark, data_dir), as_of)


def pagerank_as_of(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Rank of every vertex of the snapshot at the cutoff after ``rounds`` rounds."""
    parse_cutoff(as_of)
    rk.check_rounds(rounds)
    return rk.pagerank(_pages(spark, data_dir, as_of), rounds).select("title", "rank")


def pagerank_at_reference_cutoffs(
    spark: SparkSession, data_dir: str, cutoffs=STANDARD_CUTOFFS, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Ranks at several cutoffs, computed together in one set of rounds."""
    rk.check_rounds(rounds)
    pages = snap.link_snapshots(read_revisions(spark, data_dir), list(cutoffs))
    return rk.pagerank(pages, rounds, keys=["cutoff"]).select("cutoff", "title", "rank")


def rank_change_between_dates(
    spark: SparkSession,
    data_dir: str,
    date_from: str = "2007-01-01T00:00:00Z",
    date_to: str = "2009-01-01T00:00:00Z",
    rounds: int = DEFAULT_ROUNDS,
) -> DataFrame:
    """Rank of every title at two cutoffs (NULL where it is not a vertex)."""
    a, b = parse_cutoff(date_from), parse_cutoff(date_to)
    rk.check_rounds(rounds)
    pages = snap.link_snapshots(read_revisions(spark, data_dir), [date_from, date_to])
    ranks = rk.pagerank(pages, rounds, keys=["cutoff"])
    return ranks.groupBy("title").agg(
        F.max(F.when(F.col("cutoff") == a.literal, F.col("rank"))).alias("rank_from"),
        F.max(F.when(F.col("cutoff") == b.literal, F.col("rank"))).alias("rank_to"),
    )


def dangling_pages(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Pages without links, whose rank is not passed on, with their rank."""
    pages = rk.materialize(_pages(spark, data_dir, as_of))
    ranks = rk.pagerank(pages, rounds)
    dangling = pages.where(F.size("links") == 0).select("title", "article_id")
    return dangling.join(ranks.select("title", "rank"), "title")


def top_ranked_pages(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2009-01-01T00:00:00Z",
    rounds: int = DEFAULT_ROUNDS,
    k: int = 100,
) -> DataFrame:
    """The k highest ranked titles, ties broken by title."""
    ranks = rk.pagerank(_pages(spark, data_dir, as_of), rounds)
    return snap.top_by(
        ranks, k, [F.col("rank").desc(), F.col("title").asc()], ["title", "rank", F.col("is_page").alias("has_page")]
    )


def rank_history(
    spark: SparkSession,
    data_dir: str,
    as_of: str = DEFAULT_AS_OF,
    rounds: int = DEFAULT_ROUNDS,
    out_dir: str | None = None,
) -> DataFrame:
    """Ranks after every round; each round's state is written as its own output."""
    from linkrank.session import new_output_dir

    rk.check_rounds(rounds)
    out = out_dir or new_output_dir(spark, "rank_history")
    pages = _pages(spark, data_dir, as_of)

    def save(k: int, state: DataFrame) -> DataFrame:
        path = f"{out}/round={k}"
        state.select("title", "rank", "out_degree").write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path).select(
            "title", "out_degree", "rank"
        )

    hist = rk.rank_history(pages, rounds, on_round=save)
    return hist.select(F.col("round").cast("int").alias("round"), "title", "rank")


def rank_mass_by_round(
    spark: SparkSession, data_dir: str, as_of: str = "2009-01-01T00:00:00Z", rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Per round: vertex count, total rank and total rank of pages that send."""
    rk.check_rounds(rounds)
    pages = _pages(spark, data_dir, as_of)
    hist = rk.rank_history(pages, rounds)
    round0 = hist.where(F.col("round") == 1).select(F.lit(0).alias("round"), "out_degree", F.lit(1.0).alias("rank"))
    rows = round0.unionByName(hist.select("round", "out_degree", "rank"))
    return rows.groupBy(F.col("round").cast("int").alias("round")).agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.sum("rank").alias("rank_sum"),
        F.coalesce(F.sum(F.when(F.col("out_degree") > 0, F.col("rank"))), F.lit(0.0)).alias("sending_sum"),
    )


def pagerank_until_converged(
    spark: SparkSession,
    data_dir: str,
    as_of: str = DEFAULT_AS_OF,
    eps: float = 1e-6,
    max_rounds: int = 200,
) -> DataFrame:
    """Ranks iterated until within relative eps of the fixed point."""
    state, rounds = rk.until_converged(_pages(spark, data_dir, as_of), eps, max_rounds)
    return state.select("title", "rank", F.lit(rounds).cast("int").alias("rounds"))


def approx_rank_percentiles(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2009-01-01T00:00:00Z",
    rounds: int = DEFAULT_ROUNDS,
    probabilities=(0.5, 0.9, 0.99, 0.999),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate rank percentiles from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per task and merges them;
    with accuracy 10000 the returned value sits within 1/10000 of the
    requested position.
    """
    ranks = rk.pagerank(_pages(spark, data_dir, as_of), rounds)
    probs = [float(p) for p in probabilities]
    agg = ranks.agg(F.percentile_approx("rank", probs, accuracy).alias("q"))
    return agg.select(
        F.posexplode("q").alias("i", "rank")
    ).select(F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"), "rank")


def yearly_ranks(
    spark: SparkSession,
    data_dir: str,
    first_year: int = 2002,
    last_year: int = 2011,
    rounds: int = DEFAULT_ROUNDS,
) -> DataFrame:
    """Rank of every title at the start of each year, all years ranked together.

    One row per (as_of, title) where the title is a vertex of that year's
    snapshot; every year's graph is ranked in the same set of rounds, keyed
    by the cutoff, so ten years cost one job's shuffles rather than ten.
    """
    rk.check_rounds(rounds)
    cutoffs = [f"{y:04d}-01-01T00:00:00Z" for y in range(first_year, last_year + 1)]
    pages = snap.link_snapshots(read_revisions(spark, data_dir), cutoffs)
    ranks = rk.pagerank(pages, rounds, keys=["cutoff"])
    return ranks.select(F.col("cutoff").alias("as_of"), "title", "rank", F.col("is_page").alias("has_page"))


def article_ranks(
    spark: SparkSession, data_dir: str, as_of: str = "2009-01-01T00:00:00Z", rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Ranks of the articles alone, with links followed through redirects."""
    pages = page_states.with_state(_pages(spark, data_dir, as_of), read_page_states(spark, data_dir), as_of)
    return rk.pagerank(page_states.article_graph(pages), rounds).select("title", "rank")
