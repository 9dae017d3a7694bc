"""Benchmark passages, hard negatives and manifests compared with plain computations.  All rows are made up."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.llm import contamination
from linkrank.llm import hard_negatives as hn
from linkrank.llm.contamination import find_passages
from linkrank.llm.hard_negatives import hard_negatives, labelled_vectors
from linkrank.llm.manifest import folded_root, merkle_manifest, row_digest

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


@pytest.mark.parametrize("few_windows", [0, 200_000])
def test_passages_match_a_plain_search(spark, monkeypatch, few_windows):
    monkeypatch.setattr(contamination, "FEW_WINDOWS", few_windows)
    monkeypatch.setattr(contamination, "WORDS_AT_ONCE", 100)
    rng = random.Random(7)
    vocabulary = [*"abcdefgh", "É", "naïve", "x1", "𝒳y"]

    def text(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    items = [(i, text(rng.choice([2, 4, 7, 10, 14, 30]))) for i in range(30)]
    items += [(31, items[5][1]), (32, None), (33, " .,- "), (None, "a b c"), (34, "unseen"), (31, items[5][1])]
    docs = [(i, text(rng.randrange(60))) for i in range(60)]
    docs += [(100 + i, f"{text(9)}. {items[i][1].upper()}! {text(9)}") for i in range(30)]
    docs += [(200, None), (201, ""), (202, "Ａ １ ÀB"), (203, text(5000)), (0, docs[0][1]), (None, items[3][1])]
    windows = {}
    for item, value in items:
        words = plain_words(value)
        for i in range(max(1, len(words) - 9)):
            if words and item is not None:
                windows.setdefault(tuple(words[i : i + 10]), set()).add(str(item))
    want = []
    for doc, value in docs:
        words, hit, found = plain_words(value), set(), set()
        for window, ids in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    found |= ids
                    hit |= set(range(i, i + len(window)))
        want.append((doc, len(words), len(hit), sorted(found)))
    # The extra columns have names that the search uses itself.
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, row int, key string")
    bench = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, words int")
    rows = find_passages(table, bench).collect()

    def order(r):
        return r[0] is None, r[0] or 0, r[1]

    assert sorted([(r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in rows], key=order) == sorted(want, key=order)
    for r in rows:
        assert len({i for p in r["passages"] for i in range(p["start"], p["end"])}) == r["n_hit"]
    assert find_passages(table.limit(0), bench).count() == 0
    assert find_passages(table, bench.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


@pytest.mark.parametrize("block", [200, 2_000_000])
def test_hard_negatives_match_a_full_ranking(spark, monkeypatch, block):
    monkeypatch.setattr(hn, "BLOCK_VALUES", block)
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(size=(400, 6)) * 20) + 15
    x[100:160] = x[7]  # many equal vectors
    labels = rng.integers(0, 4, 400)
    labels[20] = 9  # an anchor without positives
    rows = [(i, int(k), v.tolist(), 0) for i, (k, v) in enumerate(zip(labels, x))]
    odd = [(400, None, x[0].tolist(), 0), (401, 1, None, 0), (402, 1, [float("nan")] * 6, 0), (403, 1, [None] * 6, 0), (None, 1, x[0].tolist(), 0), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>, key int")
    clean = labelled_vectors(table, "vec_id", "label", "embedding")
    want, keys = [], np.arange(400)
    for a in range(0, 400, 20):
        scores = (x @ x[a]).astype(int)
        order = np.lexsort((keys, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            near = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:5]
            want += [(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(near, 1)]
    assert sorted(map(tuple, hard_negatives(clean, F.col("key") % 20 == 0).collect())) == sorted(want)
    assert hard_negatives(clean, F.lit(False)).count() == 0
    assert hard_negatives(clean.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(clean.where("label = 9"), F.lit(True)).count() == 0


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(digests):
    """The top digest and the proof of each leaf."""
    nodes, proofs = [(d, [i]) for i, d in enumerate(digests)], [[] for _ in digests]
    while len(nodes) > 1:
        level = []
        for i in range(0, len(nodes), 2):
            pair = nodes[i : i + 2]
            for j, (_, below) in enumerate(pair):
                step = "".join("*" if j == k else d for k, (d, _) in enumerate(pair))
                for leaf in below:
                    proofs[leaf].append(step)
            level.append((sha(*[d for d, _ in pair]), [leaf for _, below in pair for leaf in below]))
        nodes = level
    return nodes[0][0], proofs


def test_manifest_matches_a_plain_tree(spark):
    rows = [(i, "en", f"text {i}", "k") for i in range(2500)] + [(i, None, None, "k") for i in range(2500, 2503)]
    rows += [(3000, "é", "", "k"), (3001, "", "é" * 1000, "k"), (3002, "de", "a", "k"), (3003, "de", "b", "k"), (3003, "de", "b", "k"), (None, "de", "c", "k")]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string, tree string").repartition(5)

    def leaf(r):
        return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:3]])

    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(r[1], []).append((r[0], leaf(r)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([d for _, d in groups[g]]) for g in names}
    root, tops = plain_tree([trees[g][0] for g in names])
    want = [(k, d, trees[g][0], root, below + above) for g, above in zip(names, tops) for (k, d), below in zip(groups[g], trees[g][1])]
    digest = row_digest("doc_id", "lang", "text")
    got = merkle_manifest(table, digest, "lang", "doc_id", keep={"tree": F.when(F.col("doc_id") == 7, F.lit("0" * 64)).otherwise(digest)})

    def order(r):
        return r[0] is None, r[0] or 0

    found = got.withColumn("folded", folded_root("tree", "proof")).collect()
    assert sorted([(r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof"]) for r in found], key=order) == sorted(want, key=order)
    assert [r["doc_id"] for r in found if r["folded"] != root] == [7]
    assert merkle_manifest(table.limit(0), digest, "lang", "doc_id").count() == 0
    alone = merkle_manifest(table.where("doc_id = 7"), digest, "lang", "doc_id").first()
    assert alone["leaf"] == alone["subroot"] == alone["root"] and alone["proof"] == []
