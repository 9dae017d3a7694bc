"""Approximate nearest neighbours with a pruned graph for each shard.

Equal vectors become one graph node that remembers the smallest keys (more
than k of them can never be needed).  Nodes are spread over shards of
bounded size.  In each shard a graph is built: a greedy search from the
shard's centre proposes neighbours for a node, and of these an edge is kept
only if no kept neighbour is clearly closer to its end than the node itself,
which leaves few but diverse edges.  A query walks the graph of every shard,
always expanding the closest nodes of a beam, and the shards' answers are
merged by their exact distances.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.tables import Stages
from linkrank.llm.vectors import blocks, each_with_all, spread, stacked

SHARD = 10_000
QUERIES = 20_000
DEGREE = 32
BEAM = 64
SEARCH_BEAM = 192
RELAX = 1.2
WIDTH = 4  # beam entries expanded at once
BATCH = 512


def walk(x: np.ndarray, graph: np.ndarray, start: int, q: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The closest nodes a beam search finds for each row of q, with squared distances, nearest first."""
    rows = np.arange(len(q))[:, None]
    ids = np.full((len(q), beam), -1)
    far = np.full((len(q), beam), np.inf, np.float32)
    ids[:, 0], far[:, 0] = start, ((q - x[start]) ** 2).sum(axis=1)
    done = np.ones((len(q), beam), bool)
    done[:, 0] = False
    seen = np.zeros((len(q), len(x) + 1), bool)  # the last column is for missing neighbours
    seen[:, start] = seen[:, -1] = True
    norms = (x**2).sum(axis=1)
    while True:
        live = np.flatnonzero(~done.all(axis=1))
        if not len(live):
            return ids, far
        at = np.argsort(done[live], axis=1, kind="stable")[:, :WIDTH]  # the nearest that are not expanded
        open_ = ~done[live[:, None], at]
        done[live[:, None], at] = True
        near = np.where(open_[:, :, None], graph[ids[live[:, None], at]], -1).reshape(len(live), -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[live[:, None], near]] = -1
        seen[live[:, None], near] = True
        dots = np.matmul(x[near], q[live][:, :, None])[:, :, 0]
        apart = np.where(near >= 0, norms[near] - 2 * dots + (q[live] ** 2).sum(axis=1)[:, None], np.inf).astype(np.float32)
        all_far, all_ids = np.hstack([far[live], apart]), np.hstack([ids[live], near])
        all_done = np.hstack([done[live], near < 0])
        order = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        here = rows[: len(live)]
        far[live], ids[live], done[live] = all_far[here, order], all_ids[here, order], all_done[here, order]


def prune(x: np.ndarray, nodes: np.ndarray, near: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for each node out of the candidates ``near`` (-1: none)."""
    near = np.where(near == nodes[:, None], -1, near)
    points = x[near]
    apart = np.where(near >= 0, ((points - x[nodes][:, None]) ** 2).sum(axis=2), np.inf)
    order = np.argsort(apart, axis=1)
    rows = np.arange(len(nodes))
    near, apart, points = near[rows[:, None], order], apart[rows[:, None], order], points[rows[:, None], order]
    alive, out = near >= 0, np.full((len(nodes), degree), -1)
    norms = (points**2).sum(axis=2)
    for i in range(degree):
        pick = alive.argmax(axis=1)
        some = alive[rows, pick]
        if not some.any():
            break
        out[some, i] = near[rows, pick][some]
        chosen = points[rows, pick]
        between = norms + norms[rows, pick][:, None] - 2 * np.matmul(points, chosen[:, :, None])[:, :, 0]
        alive &= relax**2 * between > apart
        alive[rows, pick] = False
    return out


def build_graph(x: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relax: float = RELAX, seed: int = 5) -> tuple[np.ndarray, int]:
    """(neighbours of each row of x, start node)."""
    n, rng = len(x), np.random.default_rng(seed)
    graph = np.full((n, degree), -1)
    graph[:, : degree // 2] = rng.integers(0, n, (n, degree // 2))
    start = int(((x - x.mean(axis=0)) ** 2).sum(axis=1).argmin())
    order = rng.permutation(n)
    for at in range(0, n, BATCH):
        nodes = order[at : at + BATCH]
        found, _ = walk(x, graph, start, x[nodes], beam)
        graph[nodes] = prune(x, nodes, np.hstack([found, graph[nodes]]), degree, relax)
        # The new neighbours link back; full lists are pruned again.
        ends, sources = graph[nodes].ravel(), np.repeat(nodes, degree)
        ends, sources = ends[ends >= 0], sources[ends >= 0]
        by_end = np.argsort(ends, kind="stable")
        ends, sources = ends[by_end], sources[by_end]
        targets, first, count = np.unique(ends, return_index=True, return_counts=True)
        back = np.full((len(targets), int(count.max(initial=0))), -1)
        back[np.repeat(np.arange(len(targets)), count), np.arange(len(ends)) - np.repeat(first, count)] = sources
        for i in range(0, len(targets), BATCH):
            part = slice(i, i + BATCH)
            graph[targets[part]] = prune(x, targets[part], np.hstack([graph[targets[part]], back[part]]), degree, relax)
    return graph, start


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 10, beam: int = SEARCH_BEAM) -> DataFrame:
    """(query_id, rank, key, distance): the nearest others found for every query, nearest first.

    ``vectors`` has (key, vector), one row per key, as ``clean_vectors``
    gives them; vectors of length zero take no part.  Distances are
    Euclidean, in double precision on the given vectors; ties go to the
    smaller key.  With fewer than k others, all of them are found.
    """
    stages = Stages(vectors.sparkSession, "neighbours")
    rows = vectors.where(F.exists("vector", lambda x: x != 0))
    same = Window.partitionBy("vector").orderBy("key")
    # k + 1 of equal vectors, as a query may be one of them.
    few = rows.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
    nodes = stages.write(few.groupBy("vector").agg(F.array_sort(F.collect_list("key")).alias("keys")), "nodes")
    count, size = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
    shards = blocks(count, SHARD)

    def index(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("keys", key=lambda s: s.str[0], ignore_index=True)
        graph, start = build_graph(stacked(shard["vector"], size).astype(np.float32))
        return shard.assign(node=np.arange(len(shard)), start=start, near=list(graph))

    fields = "shard int, vector array<double>, keys array<long>"
    placed = nodes.select(spread("vector", shards).alias("shard"), "vector", "keys")
    graphs = stages.write(placed.groupBy("shard").applyInPandas(index, fields + ", node int, start int, near array<int>"), "graphs")
    queries = rows.where(is_query)
    groups = blocks(queries.count(), QUERIES)
    queries = each_with_all(queries.withColumn("block", spread("key", groups)), shards, "shard")

    def search(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(shard):
            shard = shard.sort_values("node", ignore_index=True)
            x, graph = stacked(shard["vector"], size), np.stack(shard["near"])
            q, keys, narrow = stacked(asked["vector"], size), shard["keys"].to_numpy(), x.astype(np.float32)
            for at in range(0, len(q), BATCH):
                found, _ = walk(narrow, graph, int(shard["start"][0]), q[at : at + BATCH].astype(np.float32), beam)
                for i, near in enumerate(found, at):
                    near = near[near >= 0][: 2 * k + 2]  # rounding may swap neighbours near the end
                    apart = np.sqrt(((x[near] - q[i]) ** 2).sum(axis=1))
                    own = asked["key"].iat[i]
                    hits = sorted((d, key) for d, n in zip(apart, near, strict=True) for key in keys[n] if key != own)[:k]
                    out += [(own, key, d) for d, key in hits]
        return pd.DataFrame(out, columns=["query_id", "key", "distance"])

    found = (
        queries.groupBy("shard", "block")
        .cogroup(each_with_all(graphs, groups, "block").groupBy("shard", "block"))
        .applyInPandas(search, "query_id long, key long, distance double")
    )
    best = Window.partitionBy("query_id").orderBy("distance", "key")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "key", "distance")
