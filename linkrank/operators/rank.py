"""Iterative link ranking without normalisation.

With E the links of a snapshot and V its page titles plus link targets::

    r0(v)     = 1
    r(k+1)(v) = base + damping * sum(r_k(u) / |L(u)| for pages u linking to v)

A page without links sends nothing and its rank is not redistributed, so
ranks sum to neither 1 nor |V|.

Plan of one round, with P the session's shuffle partition count:

* The pages are checkpointed once, so the snapshot behind them is computed
  a single time.  ``edges`` (src, chunk, dst) and ``vertices`` (title,
  out_degree) are built from them, checkpointed, then hash-partitioned into
  P parts - edges on (src, chunk), vertices on title - and persisted.  A
  cached relation keeps its partitioning, so neither is shuffled again; if
  an executor is lost its blocks are rebuilt from the checkpoint files.
  A page with more than ``chunk_links`` links is cut into several chunks,
  so a hub page's links spread over many tasks.
* Senders - pages with links, one row per chunk carrying rank / out-degree
  - are the only side shuffled into the edge partitioning; the join is a
  shuffled hash join that builds on the senders, so the edges are neither
  moved nor sorted.
* Contributions are summed per target with a partial aggregate before the
  exchange, so a title linked from everywhere costs one row per map task.
* The sums are left-joined onto the vertices, which already sit in the
  sums' partitioning, so the new state needs no further shuffle.
* The new state is checkpointed, which cuts the lineage every round; a lost
  executor costs at most one round of recomputation.

Ranking until the ranks settle takes more rounds, so it passes on numbers
instead of titles and only what still changes (see ``settle``).  It reads each
state several times, so there the state goes through a written table instead
(see ``write_stage``).

No side is broadcast on a size estimate; the hints keep the joins
partitioned however large the graph grows.

Several graphs (e.g. one per cutoff) are ranked together by adding key
columns; every join and aggregate then also groups by those keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import partitions, shared_dir

BASE = 0.15
DAMPING = 0.85

# Links per sending unit; pages with more links are cut into chunks.
CHUNK_LINKS = 4096


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint to the shared folder: data survives executor loss, lineage is cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_stage(df: DataFrame) -> DataFrame:
    """Write to a new Parquet table in the shared folder and read it back.

    Used instead of a checkpoint in loops that read the previous state
    twice per step: a checkpointed frame keeps its origin plan for
    statistics, and joining a state with itself every step makes that
    history branch, so planning time grows geometrically with the steps.
    A written table starts each step from a plain file scan.
    """
    import uuid

    spark = df.sparkSession
    path = f"{shared_dir(spark)}/stages/{uuid.uuid4().hex}"
    df.write.parquet(path)
    staged = spark.read.schema(df.schema).parquet(path)
    _STAGE_PATHS[id(staged)] = path
    return staged


# Folders written by write_stage in this run, by the id of the frame reading them.
_STAGE_PATHS: dict[int, str] = {}


def drop_stage(df: DataFrame) -> None:
    """Delete the table behind a frame returned by write_stage, once nothing reads it."""
    from linkrank.sources.files import remove_tree

    path = _STAGE_PATHS.pop(id(df), None)
    if path is not None:
        remove_tree(df.sparkSession, path)


def pin(df: DataFrame, n: int, cols: Sequence[str]) -> DataFrame:
    """Checkpoint, then hash-partition into n parts and persist, keeping the partitioning."""
    pinned = materialize(df).repartition(n, *cols).persist(StorageLevel.MEMORY_AND_DISK)
    pinned.count()
    return pinned


@dataclass
class RankGraph:
    """A link graph prepared for ranking.

    edges: keys, src, chunk, dst - partitioned on (keys, src, chunk).
    vertices: keys, title, out_degree (NULL for a title without a page) -
    partitioned on (keys, title).
    """

    keys: tuple[str, ...]
    edges: DataFrame
    vertices: DataFrame
    n_parts: int
    chunk_links: int

    def release(self) -> None:
        """Drop the cached edges and vertices once the result is materialised."""
        self.edges.unpersist()
        self.vertices.unpersist()


def build_graph(
    pages: DataFrame,
    keys: Sequence[str] = (),
    extra_titles: DataFrame | None = None,
    chunk_links: int = CHUNK_LINKS,
    stored: bool = False,
) -> RankGraph:
    """Prepare pages (keys, title, links) for ranking.

    ``extra_titles`` (keys, title) adds vertices that are neither pages nor
    link targets, e.g. titles of saved state without a page.  ``stored`` says
    that the pages are a checkpoint or a table already.
    """
    keys = tuple(keys)
    n = partitions(pages.sparkSession)
    # Both the edges and the vertices come from the pages; materialising them
    # once means the snapshot behind them is computed once, not twice.
    pages = pages.select(*keys, "title", "links")
    if not stored:
        pages = materialize(pages)
    edges = (
        pages.where(F.size("links") > 0)
        .select(*keys, F.col("title").alias("src"), F.posexplode("links").alias("pos", "dst"))
        .select(*keys, "src", F.floor(F.col("pos") / chunk_links).cast("int").alias("chunk"), "dst")
    )
    page_v = pages.select(*keys, "title", F.size("links").alias("out_degree"))
    target_v = pages.select(*keys, F.explode("links").alias("title"), F.lit(None).cast("int").alias("out_degree"))
    parts = page_v.unionByName(target_v)
    if extra_titles is not None:
        parts = parts.unionByName(
            extra_titles.select(*keys, "title", F.lit(None).cast("int").alias("out_degree"))
        )
    vertices = parts.groupBy(*keys, "title").agg(F.max("out_degree").alias("out_degree"))
    return RankGraph(
        keys,
        pin(edges, n, [*keys, "src", "chunk"]),
        pin(vertices, n, [*keys, "title"]),
        n,
        chunk_links,
    )


def initial_state(graph: RankGraph, init: DataFrame | None = None, start: float = 1.0) -> DataFrame:
    """Round-0 state (keys, title, out_degree, rank): ``start`` or saved ranks."""
    keys = list(graph.keys)
    if init is None:
        return graph.vertices.select(*keys, "title", "out_degree", F.lit(start).alias("rank"))
    saved = init.select(*keys, "title", F.col("rank").alias("saved"))
    return graph.vertices.join(saved.hint("shuffle_hash"), [*keys, "title"], "left").select(
        *keys, "title", "out_degree", F.coalesce("saved", F.lit(start)).alias("rank")
    )


def contributions(graph: RankGraph, state: DataFrame) -> DataFrame:
    """What each page sends along each link this round: (keys, src, dst, share)."""
    keys = list(graph.keys)
    last_chunk = F.floor((F.col("out_degree") - 1) / graph.chunk_links).cast("int")
    senders = state.where(F.col("out_degree") > 0).select(
        *keys,
        F.col("title").alias("src"),
        (F.col("rank") / F.col("out_degree")).alias("share"),
        F.explode(F.sequence(F.lit(0), last_chunk)).alias("chunk"),
    )
    joined = graph.edges.join(senders.hint("shuffle_hash"), [*keys, "src", "chunk"])
    return joined.select(*keys, "src", "dst", "share")


def rank_round(graph: RankGraph, state: DataFrame, base: float = BASE, damping: float = DAMPING) -> DataFrame:
    """One synchronous round: (keys, title, out_degree, rank)."""
    keys = list(graph.keys)
    sums = (
        contributions(graph, state)
        .groupBy(*keys, F.col("dst").alias("title"))
        .agg(F.sum("share").alias("received"))
    )
    joined = graph.vertices.join(sums.hint("shuffle_hash"), [*keys, "title"], "left")
    return joined.select(
        *keys,
        "title",
        "out_degree",
        (F.lit(base) + F.lit(damping) * F.coalesce("received", F.lit(0.0))).alias("rank"),
    )


def iterate(
    graph: RankGraph,
    rounds: int,
    init: DataFrame | None = None,
    base: float = BASE,
    damping: float = DAMPING,
    on_round: Callable[[int, DataFrame], DataFrame | None] | None = None,
    start_round: int = 0,
) -> DataFrame:
    """Run rounds start_round+1 .. rounds and return the last state.

    ``on_round(k, state)`` sees each materialised state; if it returns a
    DataFrame (e.g. the state written out and read back), that continues
    the iteration instead.
    """
    check_rounds(rounds)
    state = initial_state(graph, init)
    keys = list(graph.keys)
    for k in range(start_round + 1, rounds + 1):
        state = materialize(rank_round(graph, state, base, damping))
        if on_round is not None:
            replaced = on_round(k, state)
            if replaced is not None:
                state = replaced
        state = state.select(*keys, "title", "out_degree", "rank")
    return state


def check_rounds(rounds: int) -> None:
    if not isinstance(rounds, int) or rounds < 1:
        raise ValueError(f"rounds must be an integer of at least 1, got {rounds!r}")


def pagerank(
    pages: DataFrame,
    rounds: int,
    keys: Sequence[str] = (),
    init: DataFrame | None = None,
    extra_titles: DataFrame | None = None,
) -> DataFrame:
    """Ranks after exactly ``rounds`` rounds: (keys, title, rank, is_page)."""
    check_rounds(rounds)
    graph = build_graph(pages, keys, extra_titles)
    state = iterate(graph, rounds, init)
    graph.release()
    return state.select(*keys, "title", "rank", F.col("out_degree").isNotNull().alias("is_page"))


def rank_history(pages: DataFrame, rounds: int, keys: Sequence[str] = (), on_round=None) -> DataFrame:
    """Ranks after every round: (round, keys, title, rank, out_degree).

    Each round's state is materialised; the union reads those materialised
    states, so nothing is recomputed.
    """
    check_rounds(rounds)
    graph = build_graph(pages, keys)
    kept: list[DataFrame] = []

    def keep(k: int, state: DataFrame) -> DataFrame | None:
        replaced = on_round(k, state) if on_round is not None else None
        cur = replaced if replaced is not None else state
        kept.append(cur.select(F.lit(k).alias("round"), *keys, "title", "rank", "out_degree"))
        return replaced

    iterate(graph, rounds, on_round=keep)
    graph.release()
    out = kept[0]
    for part in kept[1:]:
        out = out.unionByName(part)
    return out


def title_number(title, salt: int, keys: Sequence[str] = ()):
    """A number for a title (within its keys) that needs no lookup: a 64-bit hash."""
    return F.xxhash64(F.lit(salt), *keys, title)


def number_links(pages: DataFrame, titles: DataFrame, keys: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Give every title a number and link the numbers, for rankings that take many rounds.

    Returns ``titles`` with an ``id``, from ``write_stage``, and the pinned
    links (id, n_links, targets).  Should two titles get the same number, all
    are numbered again with another salt.
    """
    for salt in range(10):
        numbered = write_stage(titles.withColumn("id", title_number(F.col("title"), salt, keys)))
        n, n_ids = numbered.agg(F.count(F.lit(1)), F.count_distinct("id")).first()
        if n == n_ids:
            break
        drop_stage(numbered)
    else:
        raise ValueError("every title may come only once")
    links = pages.where(F.size("links") > 0).select(
        title_number(F.col("title"), salt, keys).alias("id"),
        F.size("links").alias("n_links"),
        F.transform("links", lambda t: title_number(t, salt, keys)).alias("targets"),
    )
    return numbered, pin(links, partitions(pages.sparkSession), ["id"])


def passed_on(links: DataFrame, amounts: DataFrame) -> DataFrame:
    """What titles receive if others pass on (id, amount) along their links: (id, received)."""
    shares = links.join(amounts.hint("shuffle_hash"), "id").select(
        F.explode("targets").alias("id"), (F.lit(DAMPING) * F.col("amount") / F.col("n_links")).alias("share")
    )
    return shares.groupBy("id").agg(F.sum("share").alias("received")).hint("shuffle_hash")


def settle(links: DataFrame, start: DataFrame, eps: float, max_rounds: int | None = None) -> tuple[DataFrame, int, int]:
    """Move ranks to within relative ``eps`` of the fixed point, from any (id, rank, residual).

    A residual is how far the update rule would still move a rank.  Each round
    adds those that matter to their ranks and passes them on.  If none is above
    d, every rank is within d / base of its fixed point, relative to it: the
    changes still to come are at most what a start value of d at every title
    would add up to.  Stopping at d = eps * base / 2 therefore holds whatever
    the size of the graph.

    Ranks and residuals depend on each other linearly, so a mix of two states
    is a state, too.  Every round starts from the mix with the last state that
    has the smallest residuals, which saves many rounds.  A plain round shrinks
    their sum to ``DAMPING`` of it at least; once a mix does worse, plain rounds
    finish the work, so it always ends.

    Titles without links pass nothing on.  They stay out of the rounds and get
    what all rounds together changed at the end.

    ``start`` must be stored, as it is read again then.  Returns the last
    state, from ``write_stage``, the number of rounds, and how many residuals
    were passed on.
    """
    tol = eps * BASE / 2
    turn = F.col("residual") - F.col("last_residual")
    state = write_stage(
        start.join(links.select("id").hint("shuffle_hash"), "id", "left_semi").select(
            "id", "rank", "residual", F.col("rank").alias("last_rank"), F.col("residual").alias("last_residual"), F.lit(False).alias("moved")
        )
    )
    rounds, passed, before, mixing = 0, 0, float("inf"), True
    while True:
        largest, total, along, square, moved = (
            x or 0
            for x in state.agg(
                F.max(F.abs("residual")), F.sum(F.abs("residual")), F.sum(F.col("residual") * turn), F.sum(turn * turn), F.count_if("moved")
            ).first()
        )
        passed += moved
        if largest <= tol:
            break
        if rounds == max_rounds:
            raise RuntimeError(f"the ranks did not settle within {max_rounds} rounds")
        mixing = mixing and total <= DAMPING * before
        before = total
        weight = F.lit(-along / square if mixing and square else 0.0)
        mixed = state.select(
            "id",
            (F.col("rank") + weight * (F.col("rank") - F.col("last_rank"))).alias("rank"),
            (F.col("residual") + weight * turn).alias("residual"),
            F.col("rank").alias("last_rank"),
            F.col("residual").alias("last_residual"),
        ).withColumn("moved", F.abs("residual") > tol)
        received = passed_on(links, mixed.where("moved").select("id", F.col("residual").alias("amount")))
        after = write_stage(
            mixed.join(received, "id", "left").select(
                "id",
                F.when(F.col("moved"), F.col("rank") + F.col("residual")).otherwise(F.col("rank")).alias("rank"),
                (F.when(F.col("moved"), 0.0).otherwise(F.col("residual")) + F.coalesce("received", F.lit(0.0))).alias("residual"),
                "last_rank",
                "last_residual",
                "moved",
            )
        )
        drop_stage(state)
        state = after
        rounds += 1
    ends = state.select("id", F.col("rank").alias("end"), F.col("residual").alias("left")).hint("shuffle_hash")
    changes = start.join(ends, "id").select("id", (F.col("end") - F.col("rank")).alias("amount")).where("amount != 0")
    out = write_stage(
        start.join(ends, "id", "left").join(passed_on(links, changes), "id", "left").select(
            "id",
            F.coalesce("end", F.col("rank") + F.col("residual") + F.coalesce("received", F.lit(0.0))).alias("rank"),
            F.coalesce("left", F.lit(0.0)).alias("residual"),
        )
    )
    drop_stage(state)
    return out, rounds, passed


def until_converged(
    pages: DataFrame,
    eps: float = 1e-6,
    max_rounds: int = 200,
    keys: Sequence[str] = (),
    stored: bool = False,
) -> tuple[DataFrame, int]:
    """Rank until the ranks are within relative ``eps`` of the fixed point.

    Every title starts with 1; ``settle`` says how the rounds go on and when
    they end.  Raises RuntimeError if ``max_rounds`` are not enough.
    ``stored`` says that the pages are a checkpoint or a table already.
    Returns (keys, title, rank, residual, is_page) and the number of rounds run.
    """
    check_rounds(max_rounds)
    keys = list(keys)
    pages = pages.select(*keys, "title", "links")
    if not stored:
        pages = materialize(pages)
    page_titles = pages.select(*keys, "title", F.lit(True).alias("is_page"))
    targets = pages.select(*keys, F.explode("links").alias("title"), F.lit(False).alias("is_page"))
    titles = page_titles.unionByName(targets).groupBy(*keys, "title").agg(F.max("is_page").alias("is_page"))
    numbered, links = number_links(pages, titles, keys)
    received = passed_on(links, numbered.select("id", F.lit(1.0).alias("amount")))
    first = write_stage(numbered.select("id").join(received, "id", "left").select("id", (F.lit(BASE) + F.coalesce("received", F.lit(0.0))).alias("rank")))
    change = passed_on(links, first.select("id", (F.col("rank") - 1.0).alias("amount")))
    start = write_stage(first.join(change, "id", "left").select("id", "rank", F.coalesce("received", F.lit(0.0)).alias("residual")))
    state, rounds, _ = settle(links, start, eps, max_rounds - 1)
    out = materialize(numbered.join(state.hint("shuffle_hash"), "id").select(*keys, "title", "rank", "residual", "is_page"))
    links.unpersist()
    for stage in (numbered, first, start, state):
        drop_stage(stage)
    return out, rounds + 1


def damped_sum(vertex_titles: DataFrame, contribs: DataFrame, base: float = BASE, damping: float = DAMPING) -> DataFrame:
    """``base + damping * sum(share)`` for every vertex; base alone for one that receives nothing.

    ``contribs`` has (dst, share); the sums are computed with a partial
    aggregate before the shuffle and left-joined onto all vertices.
    """
    sums = contribs.groupBy(F.col("dst").alias("title")).agg(F.sum("share").alias("received"))
    return vertex_titles.select("title").join(sums, "title", "left").select(
        "title", (F.lit(base) + F.lit(damping) * F.coalesce("received", F.lit(0.0))).alias("rank")
    )


def attach_links(ranks: DataFrame, pages: DataFrame) -> DataFrame:
    """Pair every title's rank with its links, keeping titles found on one side only.

    Returns (title, rank, links): links NULL for a title without a page, rank
    NULL for a page that has no rank yet.
    """
    return ranks.select("title", "rank").join(pages.select("title", "links"), "title", "full_outer")
