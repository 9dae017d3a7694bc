"""Near-duplicate groups from probability MinHash over weighted word shingles.

1. Rows with the same text are reduced to one node each, so a text copied
   a million times costs one row from here on.
2. A text's shingles are runs of five lower-cased words (all its words, if
   it has fewer), weighted from 1 to 1.1 by their length in characters.
   The range is narrow because links are judged by the plain similarity: a
   long word that differs must not keep two texts apart.  Every shingle
   sends a stream of exponential arrivals with its weight as the rate, each
   arrival to a random component of the signature; the earliest arrival
   owns the component, and a stream ends once it is later than everything
   the signature holds.  Two signatures then agree in a component with the
   probability Jaccard similarity of the texts.
3. Signatures are cut into bands.  A plain similarity of 0.8 is a weighted
   one of 0.784 or more, so 3 in 100,000 such pairs share no band.  Texts
   that share a band are compared with the band's first text only, so a
   bucket of n texts costs n pairs.
4. The shingle sets of each pair are compared exactly; pairs at or above
   the threshold are links, and connected texts form a group.
5. A bucket that then still holds several groups has gathered texts that are
   somewhat alike, such as those with one long passage in common.  They get
   a second, longer signature with longer bands, which splits such buckets:
   2 in 100,000 pairs at a similarity of 0.8 share none of its bands, and
   of texts that are half alike most share none.
6. The texts left in buckets with several groups are searched completely.
   Two similar texts must share one of their rarest shingles, near enough to
   the front that those behind it suffice for the similarity; only such pairs
   of different groups are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, IntegerType, LongType, StructField, StructType

from linkrank.llm.components import connected_groups
from linkrank.llm.tables import Stages

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 30
ROWS = 5
LONGER_BANDS = 60  # the second signature, for texts in buckets that hold several groups
LONGER_ROWS = 8
BLOCK = 200_000  # words whose arrivals a task has in memory at a time, but for longer texts
HEAVIEST = 1.1  # weight of a shingle of LONG characters or more; an empty one would have 1
LONG = 60

_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all output bits depend on all input bits."""
    x = x + _MIX[0]
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


def weighted_shingles(words: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes and weights; the low byte of a word is its length."""
    words = words.astype(np.int64).view(np.uint64)
    size = min(size, len(words))
    n = len(words) - size + 1
    hashes = np.zeros(n, np.uint64)
    weights = np.zeros(n, np.float64)
    for i in range(size):
        part = words[i : i + n]
        hashes = mix(hashes * _MIX[1] + part)
        weights += (part & np.uint64(255)).astype(np.float64)
    hashes, first = np.unique(hashes, return_index=True)
    return hashes, 1 + (HEAVIEST - 1) * np.minimum(weights[first] / LONG, 1)


def signatures(sets: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """One signature of ``size`` components for each weighted set, all sets at once."""
    owner = np.repeat(np.arange(len(sets)), [len(h) for h, _ in sets])
    hashes = np.concatenate([h for h, _ in sets])
    weights = np.concatenate([w for _, w in sets])
    earliest = np.full(len(sets) * size, np.inf)
    owns = np.zeros(len(sets) * size, np.uint64)
    time = np.zeros(len(hashes))
    state = hashes.copy()
    while len(owner):
        state = mix(state)
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53) / weights
        cell = owner * size + (mix(state ^ _MIX[2]) % np.uint64(size)).astype(np.int64)
        better = np.flatnonzero(time < earliest[cell])
        # Latest first: of several arrivals in a cell, the last assignment is the earliest.
        better = better[np.argsort(-time[better], kind="stable")]
        earliest[cell[better]] = time[better]
        owns[cell[better]] = hashes[better]
        going = time < earliest.reshape(-1, size).max(axis=1)[owner]
        owner, hashes, weights, time, state = (a[going] for a in (owner, hashes, weights, time, state))
    return owns.reshape(-1, size)


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """A 64-bit key for each band of each signature; equal only within one band position."""
    parts = signature.reshape(len(signature), bands, -1)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for i in range(parts.shape[2]):
        keys = mix(keys * _MIX[2] + parts[:, :, i])
    return keys.view(np.int64)


_SKETCH = StructType([StructField("bands", ArrayType(LongType())), StructField("shingles", BinaryType())])


def in_blocks(values: pd.Series, size: int = BLOCK) -> Iterator[pd.Series]:
    """Consecutive parts of a column of arrays that hold about ``size`` elements each."""
    part = values.map(len).cumsum() // size
    for _, block in values.groupby(part.to_numpy()):
        yield block


def sketcher(size: int, bands: int, rows: int):
    """Column function: hashed words to band keys and the sorted 32-bit shingle set."""

    @F.pandas_udf(_SKETCH)
    def sketch(words: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in words:
            for block in in_blocks(batch):
                weighted = [weighted_shingles(w, size) for w in block]
                keys = list(band_keys(signatures(weighted, bands * rows), bands))
                sets = [np.unique((h >> np.uint64(32)).astype(np.uint32)).tobytes() for h, _ in weighted]
                yield pd.DataFrame({"bands": keys, "shingles": sets})

    return sketch


def longer_bands(bands: int = LONGER_BANDS, rows: int = LONGER_ROWS):
    """Column function: shingle sets to the band keys of a signature in which all shingles weigh the same."""

    @F.pandas_udf(ArrayType(LongType()))
    def keys(sets: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in sets:
            for block in in_blocks(batch.map(lambda s: np.frombuffer(s, np.uint32))):
                even = [(mix(s.astype(np.uint64)), np.ones(len(s))) for s in block]
                yield pd.Series(list(band_keys(signatures(even, bands * rows), bands)))

    return keys


def similar(threshold: float):
    """Column function: do two shingle sets have at least this Jaccard similarity?"""

    @F.pandas_udf(BooleanType())
    def check(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(left, right, strict=True):
            x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
            if min(len(x), len(y)) < threshold * max(len(x), len(y)):
                out.append(False)
                continue
            both = np.concatenate([x, y])
            both.sort()
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            out.append(common >= threshold * (len(both) - common) - 1e-9)
        return pd.Series(out, dtype=bool)

    return check


@F.pandas_udf(ArrayType(IntegerType()))
def shingle_numbers(sets: pd.Series) -> pd.Series:
    return pd.Series([np.frombuffer(s, np.int32) for s in sets])


def pairs_across_groups(texts: DataFrame, threshold: float, stages: Stages) -> DataFrame:
    """Pairs (node, other) of different groups, among them all with at least this Jaccard similarity.

    ``texts`` has (node, group, shingles).  With shingles in one order for all
    texts, rarest first, two sets of sizes m and n that are similar enough
    have threshold / (1 + threshold) * (m + n) shingles in common, all of them
    at or behind the first common one.
    """
    slack = 1e-6
    single = texts.select("node", "group", F.explode(shingle_numbers("shingles")).alias("shingle"))
    counts = single.groupBy("shingle").agg(F.count("*").alias("n"))
    order = Window.partitionBy("node").orderBy("n", "shingle")
    ranked = single.join(counts, "shingle").select(
        "node", "group", "shingle", F.row_number().over(order).alias("place"), F.count("*").over(Window.partitionBy("node")).alias("size")
    )
    behind = F.col("size") - F.col("place") + 1
    front = ranked.withColumn("behind", behind).where(F.col("behind") >= threshold * F.col("size") - slack).drop("place")
    long = stages.write(front, "front")
    # The smaller set of a pair has its first common shingle still nearer to the front.
    short = long.where(F.col("behind") >= 2 * threshold / (1 + threshold) * F.col("size") - slack)
    long = long.select("shingle", *[F.col(c).alias(f"{c}_2") for c in ("node", "group", "size", "behind")])

    def enough(behind: str, size: str, behind_2: str, size_2: str) -> Column:
        """Can sets of these sizes, the second no smaller, be similar with so many shingles at or behind a common one?"""
        return F.least(behind, behind_2) >= threshold / (1 + threshold) * (F.col(size) + F.greatest(size, size_2)) - slack

    # Groups meet before their texts do, so the texts of a large group are not paired with each other.
    # A group stands for its texts with the best values that any of them has.
    ones = short.groupBy("shingle", "group").agg(F.max("behind").alias("most"), F.min("size").alias("least"))
    others = long.groupBy("shingle", "group_2").agg(F.max("behind_2").alias("most_2"), F.min("size_2").alias("least_2"))
    meeting = ones.join(others, "shingle").where(F.col("group") != F.col("group_2")).where(enough("most", "least", "most_2", "least_2"))
    half = meeting.drop("most", "least").join(short, ["shingle", "group"]).where(enough("behind", "size", "most_2", "least_2"))
    pairs = half.join(long, ["shingle", "group_2"]).where("size <= size_2").where(enough("behind", "size", "behind_2", "size_2"))
    return pairs.select(F.greatest("node", "node_2").alias("node"), F.least("node", "node_2").alias("other")).distinct()


def in_split_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """(node, group, other) for the texts of buckets (band, node) that hold several groups.

    A text without a group is its own.  ``other`` is a text of the bucket's
    lowest group, null for those of that group.
    """
    placed = members.join(groups, "node", "left").select("band", "node", F.coalesce("group", "node").alias("group"))
    several = placed.groupBy("band").agg(F.min(F.struct("group", "node")).alias("low"), F.max("group").alias("high")).where("low.group != high")
    other = F.when(F.col("group") != F.col("low.group"), F.col("low.node"))
    return placed.join(several, "band").select("node", "group", other.alias("other")).distinct()


def hashed_words(text: str):
    """The lower-cased words of a text as 64-bit hashes whose low byte is the word's length."""
    words = F.filter(F.split(F.lower(F.col(text)), r"\s+"), lambda w: w != "")
    return F.transform(
        words, lambda w: F.xxhash64(w).bitwiseAND(F.lit(-256)).bitwiseOR(F.least(F.length(w), F.lit(255)).cast("long"))
    )


def near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: float = SIMILARITY,
    shingle: int = SHINGLE,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """One row per distinct text: (text_hash, group_id, keeper).

    ``text_hash`` is the SHA-256 of the text, ``group_id`` the number of its
    group and ``keeper`` true for the one text that stands for the group:
    that of the smallest key.  Null texts and texts without a word have no
    row; they duplicate nothing.
    """
    spark = docs.sparkSession
    stages = Stages(spark, "near-duplicates")
    first = Window.partitionBy("text_hash").orderBy(F.col("key").asc_nulls_last())
    distinct = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.sha2(F.col(text), 256).alias("text_hash"))
        .where(F.col("text").rlike(r"\S"))
        .withColumn("place", F.row_number().over(first))
        .where("place = 1")
    )
    nodes = stages.write(
        distinct.select("text_hash", "key", hashed_words("text").alias("words"))
        .where(F.size("words") > 0)
        .select("text_hash", "key", sketcher(shingle, bands, rows)("words").alias("s"), F.monotonically_increasing_id().alias("node"))
        .select("node", "text_hash", "key", "s.bands", "s.shingles"),
        "nodes",
    )
    members = nodes.select("node", F.explode("bands").alias("band"))
    crowded = members.groupBy("band").agg(F.count("*").alias("n"), F.min("node").alias("other")).where("n > 1")
    buckets = stages.write(members.join(crowded, "band").select("band", "node", "other"), "buckets")
    # Most texts share no band with another; the comparisons below only move the rest.
    compared = stages.write(nodes.select("node", "shingles").join(buckets.select("node").distinct(), "node"), "compared")

    def linked(pairs: DataFrame, step: str) -> DataFrame:
        """Those pairs (node, other) whose shingle sets are similar enough."""
        left = compared.select("node", F.col("shingles").alias("a"))
        right = compared.select(F.col("node").alias("other"), F.col("shingles").alias("b"))
        both = pairs.join(left, "node").join(right, "other")
        return stages.write(both.where(similar(similarity)("a", "b")).select("node", "other"), step)

    def merged(groups: DataFrame, links: DataFrame, step: str) -> DataFrame:
        """The groups after further links."""
        return connected_groups(groups.select("node", F.col("group").alias("other")).union(links), stages, step)

    firsts = buckets.where("node != other").select("node", "other").distinct()
    groups = connected_groups(linked(firsts, "links-first"), stages, "groups-first")
    unsettled = in_split_buckets(buckets, groups).select("node").distinct().join(compared, "node")
    longer = stages.write(unsettled.select("node", F.explode(longer_bands()("shingles")).alias("band")), "longer")
    firsts = in_split_buckets(longer, groups).where("other IS NOT NULL").select("node", "other")
    groups = merged(groups, linked(firsts, "links-longer"), "groups-longer")
    rest = in_split_buckets(longer, groups).select("node", "group").distinct().join(compared, "node")
    groups = merged(groups, linked(pairs_across_groups(rest, similarity, stages), "links-rest"), "groups")
    best = groups.join(nodes.select("node", "key"), "node").groupBy("group").agg(
        F.min_by("node", F.struct(F.col("key").isNull(), "key", "node")).alias("best")
    )
    named = groups.join(best, "group").select("node", F.col("best").alias("group_id"))
    return nodes.select("node", "text_hash").join(named, "node", "left").select(
        "text_hash",
        F.coalesce("group_id", "node").alias("group_id"),
        F.coalesce(F.col("group_id") == F.col("node"), F.lit(True)).alias("keeper"),
    )
