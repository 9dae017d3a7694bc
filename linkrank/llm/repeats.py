"""Removing long passages that occur more than once, found with suffix arrays.

A repeated string of ``span`` bytes must be found wherever its copies lie,
without sorting all suffixes of the corpus in one place:

1. Anchors.  Of all ``GRAM``-byte strings inside a window of ``span`` bytes,
   the one with the smallest hash is chosen.  Copies of a window choose the
   same place, so they meet under the hash of that string.  There is about
   one anchor for 150 bytes of text.
2. An anchor's surroundings are the windows that chose it, which follow each
   other, so every window belongs to one anchor.  Equal surroundings count as
   one with a number of occurrences, so exact copies stay cheap.
3. For every anchor string with several surroundings, their suffixes from
   the anchor on are sorted.  A scan of the common-prefix lengths with a stack
   yields the tree of intervals: groups of suffixes and the length all of
   them share.  While the bytes to the left of two members agree, their match
   extends to the left; where they become diverse it is maximal.  Left and
   right match together tell which bytes belong to a repeated window.
4. Groups larger than ``GROUP`` surroundings would be too much for one task.
   Their windows are hashed and counted instead, which is exact as well and
   spreads over all tasks.  Neighbouring windows have most bytes in common, so
   only those whose common bytes occur more than once need counting.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.near_duplicates import mix
from linkrank.llm.tables import Stages
from linkrank.llm.vectors import blocks

SPAN = 400
GRAM = 100
GROUP = 20_000
BATCH = 5_000  # surroundings that a task compares at a time, about
NEXT = 50  # neighbouring windows of a large group that are first judged by their common bytes


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each position, built from hashes of powers of two."""
    total, block, width = None, mix(data.astype(np.uint64)), 1
    done = 0
    while True:
        if size & width:
            part = block[done:]
            total = part if total is None else mix(total[: len(part)] * np.uint64(31) + part[: len(total)])
            done += width
        if width * 2 > size:
            return total[: len(data) - size + 1]
        block = mix(block[:-width] * np.uint64(17) + block[width:])
        width *= 2


def anchors(data: np.ndarray, span: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(places, hashes, first, last) of the strings chosen by windows, and the starts of the windows that chose each.

    Of equal strings in a window the first is chosen.
    """
    hashes = gram_hashes(data, gram)
    wide = span - gram + 1
    lowest = over_windows(np.minimum, hashes, wide)
    # A string has the lowest hash of a window if the highest of these minima around it is its own hash.
    edge = np.zeros(wide - 1, np.uint64)
    at = np.flatnonzero(over_windows(np.maximum, np.concatenate([edge, lowest, edge]), wide) == hashes)
    chosen = hashes[at]
    # Windows with the same minimum follow each other, and so do the strings that have it.
    starts = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
    ends = np.append(starts[1:], len(lowest)) - 1
    new = np.concatenate([[True], chosen[1:] != chosen[:-1]])
    run = np.cumsum(new) - 1
    first = np.where(new, starts[run], np.concatenate([[0], at[:-1] + 1]))
    last = np.minimum(ends[run], at)
    used = first <= last
    return at[used], chosen[used], first[used], last[used]


def over_windows(best: np.ufunc, values: np.ndarray, wide: int) -> np.ndarray:
    """``best`` (minimum or maximum) over each run of ``wide`` values."""
    reach = 1
    while reach < wide:
        step = min(reach, wide - reach)
        values = best(values[:-step], values[step:])
        reach += step
    return values


def shared_right(a: bytes, b: bytes) -> int:
    """How many bytes both begin with."""
    same, end = 0, min(len(a), len(b))
    if a[:end] == b[:end]:
        return end
    while end - same > 1:
        middle = (same + end) // 2
        if a[same:middle] == b[same:middle]:
            same = middle
        else:
            end = middle
    return same


def prefix_intervals(rights: list[bytes]) -> Iterator[tuple[int, list[int]]]:
    """(common length, members) of every common-prefix interval; smaller ones before those that hold them."""
    order = sorted(range(len(rights)), key=rights.__getitem__)
    common = [shared_right(rights[a], rights[b]) for a, b in zip(order, order[1:], strict=False)] + [-1]
    stack: list[tuple[int, int]] = []  # (common length, first place)
    for place, length in enumerate(common):
        start = place
        while stack and stack[-1][0] > length:
            shared, start = stack.pop()
            yield shared, order[start : place + 1]
        if length >= 0 and (not stack or stack[-1][0] < length):
            stack.append((length, start))


def matched(rights: list[bytes], lefts: list[bytes], span: int) -> list[list[tuple[int, int]]]:
    """For each suffix the maximal stretches [-left, right) of ``span`` bytes or more that it shares with another one.

    ``lefts`` are the bytes before each suffix, nearest first.  When an
    interval joins smaller ones, its members are put in order of their left
    contexts: the match of two neighbours ends where these begin to differ.
    """
    by_left = sorted(range(len(lefts)), key=lefts.__getitem__)
    rank = {m: i for i, m in enumerate(by_left)}
    found: list[list[tuple[int, int]]] = [[] for _ in rights]
    best = [-1] * len(rights)
    merged: dict[int, list[int]] = {}  # by a member: the left ranks of its interval so far
    home = list(range(len(rights)))

    def root(m: int) -> int:
        while home[m] != m:
            home[m] = home[home[m]]
            m = home[m]
        return m

    for shared, members in prefix_intervals(rights):
        roots = sorted({root(m) for m in members}, key=lambda r: -len(merged.get(r, (0,))))
        ranks = merged.pop(roots[0], [rank[roots[0]]])
        for other in roots[1:]:
            for r in merged.pop(other, [rank[other]]):
                at = bisect_left(ranks, r)
                # The closest left contexts are neighbours in sorted order.
                for near in ranks[max(0, at - 1) : at + 1]:
                    left = shared_right(lefts[by_left[r]], lefts[by_left[near]])
                    for m in (by_left[r], by_left[near]):
                        if left > best[m]:
                            best[m] = left
                            if left + shared >= span:
                                found[m].append((-left, shared))
                ranks.insert(at, r)
            home[other] = roots[0]
        merged[roots[0]] = ranks
    return found


def _join(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def repeated_spans(texts: DataFrame, span: int = SPAN, gram: int = GRAM, group: int = GROUP) -> DataFrame:
    """(text_hash, spans): the byte ranges of each distinct text that lie in a repeated string of ``span`` bytes.

    ``texts`` has (text_hash, text, copies), one row per distinct text.
    """
    stages = Stages(texts.sparkSession, "repeats")
    columns = ["text_hash", "at", "before", "after", "anchor", "around"]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, names, numbers = [], [], [np.empty((4, 0), np.int64)]
            for key, text in zip(batch["text_hash"], batch["text"], strict=True):
                data = text.encode()
                if len(data) < span:
                    continue
                at, hashes, first, last = anchors(np.frombuffer(data, np.uint8), span, gram)
                before = at - first
                numbers.append(np.stack([at, before, last + span - at, hashes.view(np.int64)]))
                keys += [key] * len(at)
                # Where the anchor lies is part of what surrounds it.
                names += [
                    hashlib.blake2b(data[a : b + span], digest_size=16, salt=n.to_bytes(4, "big")).digest()
                    for a, b, n in zip(first.tolist(), last.tolist(), before.tolist(), strict=True)
                ]
            yield pd.DataFrame(dict(zip(columns, (keys, *np.concatenate(numbers, axis=1), names), strict=True)))

    fields = "text_hash binary, at int, before int, after int, anchor long, around binary"
    places = stages.write(texts.select("text_hash", "text").mapInPandas(find, fields), "anchors")
    sample = F.min(F.struct("text_hash", "at", "before", "after")).alias("sample")
    kinds = stages.write(places.groupBy("anchor", "around").agg(F.count("*").alias("n"), sample), "kinds")
    sizes = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    open_ = kinds.join(sizes, "anchor").select("anchor", "around", "kinds", "sample.*")
    # One text for each kind of surroundings is cut out of the documents.
    cut = open_.groupBy("text_hash").agg(F.collect_list(F.struct("anchor", "around", "kinds", "at", "before", "after")).alias("wanted"))

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, wanted in zip(batch["text"], batch["wanted"], strict=True):
                data = text.encode()
                rows = [
                    (w["anchor"], w["around"], w["kinds"], data[w["at"] - w["before"] : w["at"]][::-1], data[w["at"] : w["at"] + w["after"]]) for w in wanted
                ]
                yield pd.DataFrame(rows, columns=["anchor", "around", "kinds", "before", "after"])

    fields = "anchor long, around binary, kinds long, before binary, after binary"
    contexts = stages.write(texts.select("text_hash", "text").join(cut, "text_hash").mapInPandas(surroundings, fields), "contexts")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        groups: dict[int, list] = {}
        for anchor, *rest in zip(rows["anchor"], rows["around"], rows["before"], rows["after"], strict=True):
            groups.setdefault(anchor, []).append(rest)
        out = []
        for anchor, members in groups.items():
            hits = matched([m[2] for m in members], [m[1] for m in members], span)
            out += [(anchor, m[0], a, b) for m, spans in zip(members, hits, strict=True) for a, b in _join(spans)]
        return pd.DataFrame(out, columns=["anchor", "around", "from", "to"])

    usual = contexts.where(F.col("kinds") <= group)
    parts = F.pmod("anchor", F.lit(blocks(usual.count(), BATCH))).alias("part")
    usual = usual.groupBy(parts).applyInPandas(compare, "anchor long, around binary, from int, to int")
    large = counted_windows(contexts.where(F.col("kinds") > group), stages, span)
    # Surroundings that occur more than once are repeated as a whole.
    whole = kinds.where("n > 1").select("anchor", "around", (-F.col("sample.before")).alias("from"), F.col("sample.after").alias("to"))
    found = stages.write(usual.unionByName(large).unionByName(whole), "ranges")
    stages.drop("contexts", "kinds", "windows")
    # All ranges around an anchor hold it, so together they are one.
    wanted = found.groupBy("anchor", "around").agg(F.min("from").alias("from"), F.max("to").alias("to"))
    moved = F.struct((F.col("from") + F.col("at")).alias("from"), (F.col("to") + F.col("at")).alias("to"))
    return places.join(wanted, ["anchor", "around"]).groupBy("text_hash").agg(F.collect_list(moved).alias("spans"))


def counted_windows(contexts: DataFrame, stages: Stages, span: int) -> DataFrame:
    """(anchor, around, from, to): the bytes around each anchor in windows that occur around several, by counting windows."""
    near = min(NEXT, span)

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for anchor, around, before, after in zip(batch["anchor"], batch["around"], batch["before"], batch["after"], strict=True):
                data = np.frombuffer(before[::-1] + after, np.uint8)
                names = gram_hashes(data, span).view(np.int64)
                cores = gram_hashes(data, span - near + 1).view(np.int64)
                at = -len(before)
                while at < len(names) - len(before):
                    # Windows from ``at`` to the next multiple of ``near`` all hold the bytes from there on.
                    end = (at // near + 1) * near
                    rows.append((anchor, around, at, cores[end - 1 + len(before)], names[at + len(before) : end + len(before)]))
                    at = end
            yield pd.DataFrame(rows, columns=["anchor", "around", "from", "core", "windows"])

    fields = "anchor long, around binary, from int, core long, windows array<long>"
    rows = stages.write(contexts.mapInPandas(windows, fields).withColumn("block", F.floor(F.col("from") / near)), "windows")
    same = ["anchor", "block", "core"]
    shared = rows.groupBy(same).agg(F.count("*").alias("n")).where("n > 1").select(same)
    each = rows.join(shared, same).select("anchor", "around", F.col("from").alias("start"), F.posexplode("windows").alias("place", "window"))
    each = each.select("anchor", "around", (F.col("start") + F.col("place")).alias("from"), "window")
    # A window is counted for each anchor by itself, as each belongs to one.
    same = ["anchor", "from", "window"]
    common = each.groupBy(same).agg(F.count("*").alias("n")).where("n > 1").select(same)
    ends = F.min("from").alias("from"), (F.max("from") + span).cast("int").alias("to")
    return each.join(common, same).groupBy("anchor", "around").agg(*ends)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", span: int = SPAN, with_text: bool = True, group: int = GROUP) -> DataFrame:
    """Every document without the bytes that lie in a string of ``span`` bytes occurring elsewhere too.

    Returns (key, n_bytes, n_removed, n_spans, kept_sha256[, kept]); ``kept``
    are the remaining bytes of the UTF-8 text, which may start or end inside
    a character.  Occurrences count within and across documents and may
    overlap, and matches never cross from one document to the next.  Null
    texts are empty; repeated rows are copies of each other.  Strings with
    more than ``group`` different surroundings are settled by counting
    windows; the result is the same.
    """
    stages = Stages(docs.sparkSession, "kept")
    rows = docs.select(F.col(key), F.coalesce(text, F.lit("")).alias("text")).withColumn("text_hash", F.unhex(F.substring(F.sha2("text", 256), 1, 32)))
    copies = rows.groupBy("text_hash").agg(F.count("*").alias("copies"))
    first = Window.partitionBy("text_hash").orderBy("text_hash")
    single = rows.select("text_hash", "text").withColumn("place", F.row_number().over(first)).where("place = 1")
    texts = stages.write(single.join(copies, "text_hash").select("text_hash", "text", "copies"), "texts")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for name, value, copies, spans in zip(batch["text_hash"], batch["text"], batch["copies"], batch["spans"], strict=True):
                data = value.encode()
                if copies > 1 and len(data) >= span:
                    gone = [(0, len(data))]
                else:
                    gone = _join([(max(0, s["from"]), min(len(data), s["to"])) for s in spans]) if spans is not None else []
                kept, at = [], 0
                for a, b in gone:
                    kept.append(data[at:a])
                    at = b
                left = b"".join([*kept, data[at:]])
                row = (name, len(data), len(data) - len(left), len(gone), hashlib.sha256(left).hexdigest())
                out.append((*row, left) if with_text else row)
            yield pd.DataFrame(out, columns=["text_hash", "n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["kept"] * with_text)

    fields = "text_hash binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    results = texts.join(repeated_spans(texts, span, group=group), "text_hash", "left").mapInPandas(cut, fields)
    return rows.select(key, "text_hash").join(results, "text_hash").drop("text_hash")
