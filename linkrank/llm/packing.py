"""Packing token sequences of documents into as few fixed-size sequences as possible.

Only lengths matter for the packing, and there are at most ``capacity`` of
them, so the plan is made from a histogram of lengths however many
documents there are:

1. Long pieces are sorted by length and cut into groups of equal size; each
   length is rounded up to the longest of its group.
2. With so few sizes left, the best mix of sequence patterns is a small
   linear program, solved by generating patterns while one still pays.
3. The real, slightly shorter pieces take the places of the rounded ones.
4. What is left over and all short pieces go, longest first, where they
   leave the least room.

The plan is a list of runs: "pieces a..b of length n go to sequences s, s+1,
... at offset o".  Every piece then finds its own place from its number
among the pieces of its length; those numbers come from counts per task, so
no length, however common, meets in one task.
"""

from __future__ import annotations

import functools
import math
import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkrank.llm.tables import Stages

CAPACITY = 2048
END_ID = 0
GROUPS = 256
LONG = 3  # pieces over capacity / LONG tokens take part in the patterns
KNOWN_WORDS = 1_000_000  # words a worker remembers before it starts anew


class Run(NamedTuple):
    """``count`` pieces of one length from number ``first``: ``per`` to a sequence from ``sequence`` on, at ``place``."""

    length: int
    first: int
    count: int
    sequence: int
    per: int
    place: int


def best_pattern(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, list[int]]:
    """The most valuable multiset of sizes that fits into the capacity, by dynamic programming."""
    most = capacity // int(sizes.min())
    best = np.zeros((most + 1, capacity + 1))
    took = np.full((most + 1, capacity + 1), -1)
    room = np.arange(capacity + 1)[None, :] - sizes[:, None]
    for n in range(1, most + 1):
        gain = np.where(room >= 0, best[n - 1][np.maximum(room, 0)] + values[:, None], -1.0)
        pick = gain.argmax(axis=0)
        value = gain[pick, np.arange(capacity + 1)]
        better = value > best[n - 1] + 1e-12
        best[n] = np.where(better, value, best[n - 1])
        took[n] = np.where(better, pick, -1)
    chosen, free = [], capacity
    for n in range(most, 0, -1):
        if took[n][free] >= 0:
            chosen.append(int(took[n][free]))
            free -= int(sizes[chosen[-1]])
    return float(best[most][capacity]), chosen


def pattern_mix(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[list[int], int]]:
    """Patterns (indexes of sizes) and how often to use each, rounded down from the linear optimum."""
    size, need = np.array(sizes), np.array(demand, float)
    k = len(size)
    columns = [[i] * (capacity // int(size[i])) for i in range(k)]
    basis = np.diag([float(len(c)) for c in columns])
    use = need / np.diag(basis)
    for _ in range(50 * k):
        price = np.linalg.solve(basis.T, np.ones(k))
        worth, pattern = best_pattern(size, np.maximum(price, 0.0), capacity)
        if worth <= 1 + 1e-7:
            break
        entering = np.bincount(pattern, minlength=k).astype(float)
        change = np.linalg.solve(basis, entering)
        ratio = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1.0), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        use = np.maximum(use - step * change, 0.0)
        use[out] = step
        basis[:, out] = entering
        columns[out] = pattern
    return [(c, math.floor(u + 1e-6)) for c, u in zip(columns, use, strict=True)]


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> list[Run]:
    """Runs that place every piece of a length histogram; the number of runs depends on the capacity alone."""
    runs: list[Run] = []
    taken: Counter = Counter()
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, how many)
    used = 0

    def put(length: int, count: int, sequence: int, per: int, place: int) -> None:
        runs.append(Run(length, taken[length], count, sequence, per, place))
        taken[length] += count

    long = sorted((n for n in counts if capacity // LONG < n), reverse=True)
    total = sum(counts[n] for n in long)
    if total:
        # Slices [length, count] of each group, longest first.
        share, slices, at = math.ceil(total / groups), [[]], 0
        for n in long:
            left = counts[n]
            while left:
                if at == share:
                    slices.append([])
                    at = 0
                part = min(left, share - at)
                slices[-1].append([n, part])
                left, at = left - part, at + part
        demand: Counter = Counter()
        merged: dict[int, list] = defaultdict(list)  # groups that round up to the same length are one
        for group in slices:
            demand[group[0][0]] += sum(c for _, c in group)
            merged[group[0][0]] += group
        sizes = sorted(demand, reverse=True)
        for pattern, times in pattern_mix(sizes, [demand[s] for s in sizes], capacity):
            # The last patterns may ask for a few more pieces than a group has left.
            for i, slots in Counter(pattern).items():
                times = min(times, sum(c for _, c in merged[sizes[i]]) // slots)
            if not times:
                continue
            parts = [(used, times, 0)]
            used += times
            for i in sorted(pattern):
                source, after = merged[sizes[i]], []
                for first, many, filled in parts:
                    while many:
                        length, left = source[0]
                        n = min(left, many)
                        put(length, n, first, 1, filled)
                        after.append((first, n, filled + length))
                        first, many = first + n, many - n
                        source[0][1] -= n
                        if not source[0][1]:
                            source.pop(0)
                parts = after
            for first, many, filled in parts:
                free[capacity - filled].append((first, many))
    for length in sorted(counts, reverse=True):
        left = counts[length] - taken[length]
        for room in range(length, capacity + 1):
            while left and free[room]:
                first, many = free[room].pop()
                per = room // length
                whole = min(many, left // per)
                if whole:
                    put(length, whole * per, first, per, capacity - room)
                    free[room - per * length].append((first, whole))
                else:
                    whole = 1
                    put(length, left, first, left, capacity - room)
                    free[room - left * length].append((first, 1))
                    left = 0
                left -= whole * per if left else 0
                if many > whole:
                    free[room].append((first + whole, many - whole))
        per = capacity // length
        if whole := left // per:
            put(length, whole * per, used, per, 0)
            free[capacity - per * length].append((used, whole))
            used, left = used + whole, left - whole * per
        if left:
            put(length, left, used, left, 0)
            free[capacity - left * length].append((used, 1))
            used += 1
    return runs


@functools.lru_cache(maxsize=2)  # a Python worker keeps its words from task to task
def token_ids(tokenizer_json: str, by_word: bool):
    """A function from a text to its token ids.

    ``by_word`` is for tokenizers that lower-case, drop white space and
    treat digits and runs of letters or marks apart from each other: each
    different word is then encoded once and remembered.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core already
    tokenizer = Tokenizer.from_str(tokenizer_json)

    def ids_of(text: str) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    if not by_word:
        return ids_of
    known: dict[str, bytes] = {}
    model = tokenizer.model
    (fence,) = ids_of("0")  # stands between words that are encoded together

    def learn(words: list[str]) -> None:
        """Plain words skip the steps that would not change them; accented ones share a call."""
        accented = []
        for word in words:
            if not word.isalpha():
                known[word] = ids_of(word).tobytes()
            elif word.isascii():
                known[word] = np.array([t.id for t in model.tokenize(word)], dtype="<u4").tobytes()
            else:
                accented.append(word)
        if accented:
            ids = ids_of(" 0 ".join(accented))
            cuts = np.flatnonzero(ids == fence).tolist()
            for word, start, end in zip(accented, [-1, *cuts], [*cuts, len(ids)], strict=True):
                known[word] = ids[start + 1 : end].tobytes()

    def encode(text: str) -> np.ndarray:
        words = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        found = list(map(known.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if missing:
            parts = {}
            for word in {words[i] for i in missing}:
                end = len(word) - (word[-1:] in (".", ","))
                core = word[:end]
                lower = core.lower() if core.isascii() else core
                # Some letters end in a combining mark in lower case, which stays with what follows.
                parts[word] = (lower, word[end:]) if core.isalpha() and core.lower()[-1].isalpha() else (word,)
            learn([p for p in {p for two in parts.values() for p in two} if p not in known])
            for word, two in parts.items():
                known[word] = b"".join([known[p] for p in two])
            for i in missing:
                found[i] = known[words[i]]
            if len(known) > KNOWN_WORDS:
                known.clear()
        return np.frombuffer(b"".join(found), dtype="<u4")

    return encode


def cut_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, by_word: bool, with_ids: bool) -> DataFrame:
    """Token pieces (doc_id, piece, start, length, ids_crc32, task, number[, ids]) of every document."""
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, task, seen = token_ids(tokenizer_json, by_word), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(encode(text), np.uint32(END_ID)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    row = (doc_id, piece, start, len(part), zlib.crc32(part.tobytes()), task, seen[len(part)])
                    rows.append((*row, part.astype("int64")) if with_ids else row)
                    seen[len(part)] += 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"]
            out = pd.DataFrame(rows, columns=names + ["ids"] * with_ids)
            yield out.astype({"doc_id": "Int64"})

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long"
    kept = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return kept.mapInPandas(cut, schema + ", ids array<long>" * with_ids)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    groups: int = GROUPS,
    by_word: bool = False,
    with_ids: bool = True,
) -> DataFrame:
    """Every document's pieces with their place: sequence_id and offset.

    A document is its token ids followed by id 0, cut only if longer than
    the capacity; a null text is empty.  Rows are packed one by one, so
    repeated rows and null ids keep their own places.  The pieces of a
    sequence fill it from offset 0 without a gap.
    """
    spark = docs.sparkSession
    pieces = Stages(spark, "packing").write(cut_pieces(docs, tokenizer_path, capacity, by_word, with_ids), "pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    # At most a few runs for each length up to the capacity: small enough to broadcast at any input size.
    fields = "run_length long, first long, count long, sequence long, per long, place long"
    runs = spark.createDataFrame([tuple(r) for r in plan_sequences(counts, capacity, groups)], fields)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    at = F.col("before") + F.col("number")
    numbered = pieces.join(before, ["task", "length"]).withColumn("at", at)
    fits = (F.col("length") == F.col("run_length")) & (F.col("at") >= F.col("first")) & (F.col("at") < F.col("first") + F.col("count"))
    nth = F.col("at") - F.col("first")
    return numbered.join(F.broadcast(runs), fits).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.floor(nth / F.col("per"))).cast("long").alias("sequence_id"),
        (F.col("place") + nth % F.col("per") * F.col("length")).cast("long").alias("offset"),
        *["ids"] * with_ids,
    )
