"""Benchmark passages in documents, by a set join on rare shingles.

A window of an item occurs in a document only if each of its five-word shingles
does, so it is enough to look for one.  All documents are counted first, to
know how frequent the items' shingles are in them; then every window is filed
under its rarest one.  Documents give up only places whose shingle is such a
key, with the words around it.  A place and a window with one key match if the
window would lie within the document (its shingle's position and its length
tell) and the words are the same.

Which shingles are keys is sent to the tasks as a bit table of fixed size.  It
may let other shingles through, which the join then discards, so neither results
nor memory depend on the number of items.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tables import Stages

SHINGLE = 5

# A word is a run of ASCII letters and digits and any other characters beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

# The bit table has 2**BITS bits.
BITS = 26

# Words that a task hashes at a time, unless one text has more.
WORDS_AT_ONCE = 500_000

# Up to so many windows the join sends the windows to the documents; beyond, both are shuffled.
FEW_WINDOWS = 200_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text with ASCII letters in lower case."""
    return WORD.findall(text.encode("utf-8", "surrogatepass").lower()) if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.uint64, len(words))


def shingle_keys(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit number for each run of ``length`` words, by its first word."""
    count = max(0, len(hashes) - length + 1)
    key = np.full(count, length, np.uint64)
    for i in range(length):
        key = (key ^ hashes[i : i + count]) * _STEP
        key ^= key >> np.uint64(29)
    return key.view(np.int64)


def item_windows(items: DataFrame, key: str, text: str, window: int) -> DataFrame:
    """(item, words, keys) of every run of ``window`` words, or of all words if there are fewer."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, value in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                words = words_of(value)
                length = min(window, len(words))
                size = min(SHINGLE, length)
                keys = shingle_keys(word_hashes(words), size).tolist() if words else []
                starts = iter(range(len(words) - length + 1) if words else ())
                while some := list(islice(starts, 10_000)):
                    texts = [b" ".join(words[i : i + length]).decode("utf-8", "surrogatepass") for i in some]
                    found = [keys[i : i + length - size + 1] for i in some]
                    yield pa.RecordBatch.from_pydict(
                        {"item": pa.array([item] * len(some), pa.string()), "words": texts, "keys": pa.array(found, pa.list_(pa.int64()))}
                    )

    rows = items.where(F.col(key).isNotNull()).select(F.col(key).cast("string"), F.col(text))
    return rows.mapInArrow(cut, "item string, words string, keys array<long>").dropDuplicates(["item", "words"])


def bit_table(keys: DataFrame) -> np.ndarray:
    """The bits of all keys, a column ``key``, as 64-bit numbers: at most 2**BITS / 64 of them."""
    bit = F.shiftrightunsigned("key", 64 - BITS)
    rows = keys.groupBy(F.shiftright(bit, 6).alias("slot")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(key, {64 - BITS}) & 63))")).alias("bits"))
    found = rows.toPandas()
    table = np.zeros(2**BITS // 64, np.int64)
    table[found["slot"]] = found["bits"]
    return table.view(np.uint64)


def among(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys have their bit set."""
    bit = keys.view(np.uint64) >> np.uint64(64 - BITS)
    return (table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def text_groups(texts: list[str | None]) -> Iterator[tuple[list[list[bytes]], np.ndarray, np.ndarray]]:
    """The words of some texts at a time, all their hashes, and where each text begins among them."""
    at = 0
    while at < len(texts):
        group, total = [], 0
        while at < len(texts) and (not group or total < WORDS_AT_ONCE):
            group.append(words_of(texts[at]))
            total += len(group[-1])
            at += 1
        hashes = np.concatenate([word_hashes(words) for words in group])
        yield group, hashes, np.cumsum([0] + [len(words) for words in group])


def known_places(hashes: np.ndarray, starts: np.ndarray, length: int, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places whose shingle is in the table and lies in one text: place, text, key."""
    keys = shingle_keys(hashes, length)
    place = np.flatnonzero(among(table, keys))
    text = np.searchsorted(starts, place, "right") - 1
    inside = place + length <= starts[text + 1]
    return place[inside], text[inside], keys[place[inside]]


def shingle_counts(docs: DataFrame, text: str, table, lengths: list[int]) -> DataFrame:
    """(key, n): how often each shingle of the table occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, starts in text_groups(batch[0].to_pylist()):
                found = [known_places(hashes, starts, length, table.value)[2] for length in lengths]
                keys, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_pydict({"key": keys, "n": n})

    return docs.select(text).mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, doc_key: str = "doc_id", item_key: str = "item_id", text: str = "text") -> DataFrame:
    """(doc_key, n_words, n_hit, passages, items) of every document.

    A window is ``window`` consecutive words of an item, or all words of an
    item that has fewer.  ``passages`` are the places where windows occur in the
    document, as word numbers from 0, the end not included; ``n_hit`` is the
    number of words in them; ``items`` are the ids, as text and in order, of the
    items whose windows occur.  Null and empty texts have no words and no
    passages, items without an id or words take no part, equal items are all
    listed, and repeated documents are rows of their own.
    """
    spark = docs.sparkSession
    stages = Stages(spark, "passages")
    windows = stages.write(item_windows(items, item_key, text, window), "windows")
    lengths = sorted(r[0] for r in windows.select(F.least(F.lit(SHINGLE), F.size(F.split("words", " ")))).distinct().collect())
    shingles = windows.select("item", "words", F.posexplode("keys").alias("offset", "key"))
    if lengths:
        counts = shingle_counts(docs, text, spark.sparkContext.broadcast(bit_table(shingles)), lengths)
    else:
        counts = spark.createDataFrame([], "key long, n long")
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)), "key", "offset")).alias("rarest")
    filed = shingles.join(counts, "key", "left").groupBy("item", "words").agg(rarest)
    filed = stages.write(filed.select("item", F.split("words", " ").alias("window"), "rarest.key", "rarest.offset"), "filed")
    keys = spark.sparkContext.broadcast(bit_table(filed))
    before = window - min(SHINGLE, window)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for group, hashes, starts in text_groups(batch[1].to_pylist()):
                places: list[list[dict]] = [[] for _ in group]
                for length in lengths:
                    for place, doc, key in zip(*(a.tolist() for a in known_places(hashes, starts, length, keys.value))):
                        at = place - int(starts[doc])
                        around = group[doc][max(0, at - before) : at + window]
                        words = b" ".join(around).decode("utf-8", "surrogatepass")
                        places[doc].append({"key": key, "at": at, "around": words})
                yield pa.RecordBatch.from_arrays(
                    [batch[0].slice(done, len(group)), pa.array(np.diff(starts)), pa.array(places, place_type)], names=["doc", "n_words", "places"]
                )
                done += len(group)

    place_type = pa.list_(pa.struct([("key", pa.int64()), ("at", pa.int64()), ("around", pa.string())]))
    kind = dict(docs.dtypes)[doc_key]
    found = docs.select(doc_key, text).mapInArrow(look, f"doc {kind}, n_words long, places array<struct<key:long,at:long,around:string>>")
    found = stages.write(found.withColumn("row", F.monotonically_increasing_id()), "found")

    places = found.select("row", F.inline("places")).select("row", "key", "at", F.split("around", " ").alias("around"))
    if filed.count() <= FEW_WINDOWS:
        filed = F.broadcast(filed)
    first = F.least("at", F.lit(before)) - F.col("offset")
    fits = (first >= 0) & (first + F.size("window") <= F.size("around"))
    same = F.when(fits, F.slice("around", F.greatest(first, F.lit(0)).cast("int") + 1, F.size("window")) == F.col("window"))
    matches = places.join(filed, "key").where(same).select("row", "item", (F.col("at") - F.col("offset")).alias("start"), F.size("window").alias("length"))
    matches = matches.groupBy("row").agg(
        F.array_sort(F.collect_set("item")).alias("items"),
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("passages"),
    )
    # In order of their start, a passage adds the words that lie beyond all before it.
    nothing = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    n_hit = F.aggregate(
        "passages",
        nothing,
        lambda sofar, p: F.struct(
            F.greatest(sofar["end"], p["end"]).alias("end"), (sofar["n"] + F.greatest(p["end"] - F.greatest(sofar["end"], p["start"]), F.lit(0))).alias("n")
        ),
        lambda sofar: sofar["n"],
    )
    none = F.array()
    return found.select("row", "doc", "n_words").join(matches, "row", "left").select(
        F.col("doc").alias(doc_key),
        "n_words",
        F.coalesce(n_hit, F.lit(0)).alias("n_hit"),
        F.coalesce("passages", none.cast("array<struct<start:long,end:long>>")).alias("passages"),
        F.coalesce("items", none.cast("array<string>")).alias("items"),
    )
