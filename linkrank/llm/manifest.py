"""A Merkle tree over a table: one root for all rows, and for every row a proof that it belongs to it.

Leaves are digests of rows.  The leaves of a group (a language, say), in
order, are hashed two by two until one digest is left, and so are the groups'
digests.  A proof lists what was hashed with a row's digest on the way to
the root, so one row can be checked without reading the others.

The tree is built by time-forward processing: a node is worked on when its
label - level, then place - comes up, sends its digest to its parent, and the
messages wait in a queue ordered by label.  A task holds the queue of one block
of 1,024 leaves; between blocks the queue is a Spark shuffle, so ten levels cost
one, whatever the size of a group.  A sweep in the opposite order then hands
each node the rest of its proof.
"""

from __future__ import annotations

import hashlib
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.tables import Stages

# Levels that one task works off: blocks have 2**LEVELS leaves.
LEVELS = 10

# Stands in a step of a proof where the digest to be checked goes.
HERE = "*"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; a hyphen for null."""

    def part(column: Column | str) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[part(c) for c in columns]), 256)


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and a proof; the true root only if both are unchanged."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda digest, step: F.sha2(F.replace(step, F.lit(HERE), digest), 256))


def joined_digests(children: list[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def send_up(digests: list[str], levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The digest of a block, and what each inner node received, by (level, place) in ascending order."""
    received: dict[tuple[int, int], list[str]] = {}
    top = digests[0]
    queue = [(1, place // 2, place, digest) for place, digest in enumerate(digests)] if levels else []
    while queue:
        level, node = queue[0][:2]
        children = received[level, node] = []
        while queue and queue[0][:2] == (level, node):
            children.append(heappop(queue)[3])
        top = joined_digests(children)
        if level < levels:
            heappush(queue, (level + 1, node // 2, node, top))
    return top, received


def send_down(digests: list[str], levels: int, rest: str) -> list[str]:
    """The proof of each node of a block, given the proof of the block."""
    proofs = {(levels, 0): rest}
    for (level, node), children in reversed(send_up(digests, levels)[1].items()):
        after = proofs.pop((level, node))
        for i in range(len(children)):
            step = "".join(children[:i] + [HERE] + children[i + 1 :])
            proofs[level - 1, 2 * node + i] = f"{step},{after}" if after else step
    return [proofs[0, place] for place in range(len(digests))]


def levels_here(size: int) -> int:
    """How many levels a block goes up, in a tree that has ``size`` nodes side by side."""
    return min(LEVELS, (size - 1).bit_length())


def placed(rows: DataFrame, order: list[str], stages: Stages, step: str) -> DataFrame:
    """Rows (tree, ...) with their place in their tree's order, from 0, and the tree's size.

    Rows are dealt out by ranges of (tree, order), so a tree that holds most
    rows spreads over many tasks; places follow from the rows in each range.
    """
    sorted_rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stages.write(sorted_rows.withColumn("at", F.monotonically_increasing_id()), step)
    rows = rows.withColumn("part", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", (F.col("first") - F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("start"), F.sum("n").over(tree).alias("size")
    )
    return rows.join(runs, ["tree", "part"]).withColumn("place", F.col("at") - F.col("start")).drop("at", "part", "start")


def by_block(nodes: DataFrame):
    return nodes.withColumn("block", F.shiftright("place", LEVELS)).groupBy("tree", "block")


def climb(nodes: DataFrame, stages: Stages, step: str) -> list[DataFrame]:
    """The nodes (tree, place, size, digest), the digests of their blocks, and so on to one digest for each tree."""

    def rise(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        size = block["size"][0].as_py()
        top, _ = send_up(block["digest"].to_pylist(), levels_here(size))
        return pa.table({"tree": block["tree"][:1], "place": block["block"][:1], "size": [-(-size >> LEVELS)], "digest": [top]})

    found = [nodes]
    while len(found) == 1 or (found[-1].agg(F.max("size")).first()[0] or 0) > 1:
        blocks = by_block(found[-1].select("tree", "place", "size", "digest"))
        found.append(stages.write(blocks.applyInArrow(rise, "tree string, place long, size long, digest string"), f"{step}-{len(found)}"))
    return found


def descend(levels: list[DataFrame], ends: DataFrame) -> DataFrame:
    """The lowest nodes with their proofs, given (tree, place, top, proof) of the highest."""

    def sink(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        size = block["size"][0].as_py()
        proofs = send_down(block["digest"].to_pylist(), levels_here(size), above["proof"][0].as_py())
        top = pa.array([above["top"][0].as_py()] * len(block), pa.string())
        return block.drop_columns(["block"]).append_column("top", top).append_column("proof", pa.array(proofs, pa.string()))

    for nodes in reversed(levels[:-1]):
        schema = ", ".join(f"`{name}` {kind}" for name, kind in nodes.dtypes)
        above = ends.select("tree", F.col("place").alias("block"), "top", "proof").groupBy("tree", "block")
        ends = by_block(nodes).cogroup(above).applyInArrow(sink, f"{schema}, top string, proof string")
    return ends


def merkle_manifest(rows: DataFrame, digest: Column, group: str, order: str, keep: dict[str, Column] | None = None) -> DataFrame:
    """(order, leaf, subroot, root, proof) of every row, and the columns of ``keep``.

    ``digest`` gives a row's leaf.  Leaves of one ``group`` value stand in
    ascending ``order``, nulls first and equal ones by digest; groups in
    ascending order of their UTF-8 bytes, null first.  A node has two children
    or, at the end of a level, one; a level of one node is the top, so a lone leaf
    is its group's digest.  ``proof`` is an array of texts from the leaf up to
    the root: the digests that are hashed together, with ``*`` for the one that
    comes from below.  Repeated rows are leaves of their own; an empty table
    gives no rows.
    """
    stages = Stages(rows.sparkSession, "manifest")
    keep = keep or {}
    # The group's text with a mark before it, so that null has a key of its own that comes first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = F.struct(F.col(order).alias("order"), *[c.alias(f"keep_{name}") for name, c in keep.items()])
    leaves = stages.write(rows.select(tree.alias("tree"), F.col(order).alias("by"), digest.alias("digest"), kept.alias("kept")), "rows")
    leaves = placed(leaves, ["by", "digest"], stages, "leaves").drop("by")
    stages.drop("rows")
    groups = climb(leaves, stages, "groups")
    tops = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    whole = climb(placed(tops, ["name"], stages, "tops"), stages, "whole")
    root = whole[-1].first()
    start = whole[-1].select("tree", "place", F.lit("").alias("top"), F.lit("").alias("proof"))
    ends = descend(whole, start).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("top"), "proof")
    steps = F.filter(F.split("proof", ","), lambda step: step != "")
    return descend(groups, ends).select(
        F.col("kept.order").alias(order),
        F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"),
        F.lit(root["digest"] if root else None).cast("string").alias("root"),
        steps.alias("proof"),
        *[F.col(f"kept.keep_{name}").alias(name) for name in keep],
    )
