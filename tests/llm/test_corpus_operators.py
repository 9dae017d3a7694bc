"""Corpus and vector operators on small tables, compared with direct computations.  All texts are made up."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.llm.licenses import TEMPLATES, aligned, find_licenses, prepare, scan_licenses
from linkrank.llm.mixing import domain_weights, mixing_rates
from linkrank.llm.near_duplicates import near_duplicate_groups
from linkrank.llm.neighbours import nearest_neighbours
from linkrank.llm.packing import pack_documents, plan_sequences, token_ids
from linkrank.llm.repeats import GROUP, remove_repeats
from linkrank.llm.surrogates import entity_surrogates, replace_entities
from linkrank.llm.top_products import top_products
from linkrank.llm.toxicity import fit_toxicity
from linkrank.llm.vectors import clean_vectors
from linkrank.llm import queries


def words(rng, n):
    return [f"w{rng.randrange(500)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, null, empty and one-word texts, repeated rows and a null id."""
    rng = random.Random(3)
    base, passage = words(rng, 200), " ".join(words(rng, 130))
    near = base[:100] + ["changed"] + base[101:]
    texts = [" ".join(base), " ".join(base), " ".join(near), " ".join(words(rng, 150)), None, "", " ", "one", "x" * 5000]
    texts += [" ".join(words(rng, 20)) + " " + passage + " " + " ".join(words(rng, 9)) for _ in range(3)]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(3, texts[3], "extra"), (None, "no id é", "extra")]
    return spark.createDataFrame(rows, "doc_id long, text string, copies string")


def test_near_duplicates(docs):
    rows = docs.select("doc_id", F.sha2("text", 256).alias("text_hash")).join(near_duplicate_groups(docs), "text_hash", "left").collect()
    group = {r["doc_id"]: r["group_id"] for r in rows}
    assert group[0] == group[1] == group[2] is not None
    assert group[4] is group[5] is group[6] is None
    assert len({group[i] for i in (0, 3, 7, 8, 9, 10, 11)}) == 7
    assert [r["keeper"] for r in rows if r["doc_id"] in (0, 2)].count(True) == 1
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_long_word_does_not_hide_near_duplicates(spark):
    rng = random.Random(4)
    rows = []
    for i in range(60):
        text = [f"{rng.randrange(10**5):05d}" for _ in range(50)]
        for side in (0, 1):
            text[25] = f"{rng.randrange(10**40):040d}"
            rows.append((2 * i + side, " ".join(text)))
    groups = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r["count"] for r in groups.groupBy("group_id").count().collect()] == [2] * 60


def test_near_duplicates_among_many_texts_on_one_template(spark):
    rng = random.Random(6)
    template = words(rng, 240)
    rows = []
    for i in range(400):
        text = [w if k % 16 else f"own{i}-{k}" for k, w in enumerate(template)]
        rows.append((i, " ".join(text)))
        if i % 20 == 0:
            text[rng.randrange(240)] = "changed"
            rows.append((1000 + i, " ".join(text)))
    # With two bands of one component, most texts meet in large buckets only.
    groups = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), bands=2, rows=1)
    assert Counter(r["count"] for r in groups.groupBy("group_id").count().collect()) == {1: 380, 2: 20}


@pytest.mark.parametrize("group", [GROUP, 1])
def test_repeats_match_every_window(spark, docs, group):
    # A notice shorter than a window, with several anchors, between texts that occur once.
    rng = random.Random(8)
    notice = " ".join(words(rng, 80))[:390]
    footed = [(100 + i, " ".join([*words(rng, 60), notice, *words(rng, 60)]), "extra") for i in range(12)]
    docs = docs.union(spark.createDataFrame(footed, docs.schema))
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    seen = Counter(b[i : i + 400] for _, b in rows for i in range(len(b) - 399))
    want = []
    for key, b in rows:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 399):
            if seen[b[i : i + 400]] > 1:
                gone[i : i + 400] = True
        kept = bytes(x for x, g in zip(b, gone) if not g)
        runs = int(np.count_nonzero(np.diff(np.r_[0, gone.astype(int)]) == 1))
        want.append((key, len(b), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept))
    got = [(*r[:5], bytes(r[5])) for r in remove_repeats(docs, group=group).collect()]
    def order(r):
        return r[0] is None, r[0] or 0

    assert sorted(got, key=order) == sorted(want, key=order)


def test_packing_fills_sequences_without_gaps(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for by_word in (True, False):
        rows = pack_documents(docs, path, capacity=256, groups=4, by_word=by_word).collect()
        assert len({(r["sequence_id"], r["offset"]) for r in rows}) == len(rows)
        used = Counter()
        for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
            assert r["offset"] == used[r["sequence_id"]] and r["length"] == len(r["ids"])
            used[r["sequence_id"]] += r["length"]
        assert max(used.values()) <= 256
        assert sum(r["piece"] == 0 for r in rows) == docs.count()
    assert pack_documents(docs.limit(0), path).count() == 0


def test_words_have_the_ids_of_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        definition = f.read()
    by_word, whole = token_ids(definition, True), token_ids(definition, False)
    rng = random.Random(9)
    letters = "abZ09.,-'’!_@ßéñİıΣσςЖяżŉǰẞ中文ひ한ไทยनमस्ते\u0301\u0307\u200d\xa0\u2028🙂𝒳"
    texts = ["BELEDİYESİ. İ, ΟΔΟΣ. ŉ.", " ", ""] + [" ".join("".join(rng.choice(letters) for _ in range(rng.randrange(7))) + rng.choice(["", ".", ","]) for _ in range(40)) for _ in range(400)]
    for text in texts:
        assert by_word(text).tolist() == whole(text).tolist(), text


def test_plan_places_every_length():
    rng = random.Random(1)
    counts = Counter(min(2048, max(1, int(rng.gauss(700, 500)))) for _ in range(5000))
    runs = plan_sequences(dict(counts), 2048, 32)
    placed = Counter()
    for r in runs:
        assert r.first == placed[r.length]
        placed[r.length] += r.count
    assert placed == counts
    sequences = max(r.sequence + -(-r.count // r.per) for r in runs)
    assert sequences <= 1.03 * sum(n * c for n, c in counts.items()) / 2048 + 1


def test_surrogates_keep_form_and_identity(spark):
    text = "Maria Smith <maria.s@mail.example.com>, +1 (017) 555-7713, 10.1.2.3, card 4111111111111111; maria.s@mail.example.com"
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "Nothing here 12.")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in replace_entities(rows, "key", count="n").collect()}
    assert got[1]["n"] == 6 and (got[2]["text"], got[3]["text"], got[4]["text"]) == (None, "", "Nothing here 12.")
    new = got[1]["text"]
    for secret in ("Maria Smith", "maria.s@", "555-7713", "10.1.2.3", "4111111111111111"):
        assert secret not in new
    assert new.count(new.split("<")[1].split(">")[0]) == 2
    assert spark.sql(f"select luhn_check('{new.split('card ')[1][:16]}')").first()[0]


def test_surrogates_for_names_phones_and_scripts(spark):
    # People, numbers and addresses are made up for the test.
    people = ["Jennifer Miller", "Jean-Pierre Dubois", "Hans Müller", "María José García López", "John F. McDonald", "Ludwig van Aachen"]
    phones = ["01 23 45 67 89", "555 123 4567", "(030) 1234567", "020 7946 0958", "0221 / 123 45 67", "07700 900123", "0033 1 23 45 67 89"]
    emails = ["李小龙@example.com", "محمد@example.com", "राम@example.com"]
    plain = ["on 01.02.2003 at 12:30", "pages (1998) 123-134", "a total of 650 000 000", "the General Public License"]
    texts = [f"So {v} it is." for v in people + phones + emails + plain]
    texts += ["Jennifer Miller came. Later Miller left, and Jennifer's car too; Millers stay.", "tel. 612 345 678"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in replace_entities(rows, "key", count="n").collect()}
    for i, value in enumerate(people + phones + emails):
        new = got[i]["text"]
        assert got[i]["n"] == 1 and new.startswith("So ") and new.endswith(" it is."), (value, new)
        kept = {"van"} | ({"0033"} if value in phones else set())
        for part in value.split("@")[0].replace("-", " ").split():
            assert len(part) < 4 or part in kept or part not in new, (value, new)
    for i in range(len(texts) - 2 - len(plain), len(texts) - 2):
        assert got[i]["text"] == texts[i]
    given, family = got[len(texts) - 2]["text"].split(" came")[0].split()
    assert got[len(texts) - 2]["text"] == f"{given} {family} came. Later {family} left, and {given}'s car too; Millers stay."
    assert got[len(texts) - 2]["n"] == 3 and "612" not in got[len(texts) - 1]["text"]


def test_clashing_surrogates_are_derived_anew(spark):
    rows = spark.createDataFrame([(i, f"pin-{i:02d}") for i in range(40)], "doc_id long, text string")
    found = entity_surrogates(rows, "key", pattern=r"\d\d").collect()
    assert len({r["surrogate"] for r in found}) == 40 and max(r["attempt"] for r in found) > 0
    assert not {r["surrogate"] for r in found} & {r["value"] for r in found}
    new = replace_entities(rows, "key", pattern=r"\d\d").collect()
    assert len({r["text"] for r in new}) == 40


def test_mixing_reaches_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(f"{'ab'[i % 4 == 0]}{rng.randrange(30)}" for _ in range(50)), "ab"[i % 4 == 0]) for i in range(200)]
    table = spark.createDataFrame([*rows, (200, None, None), (201, "", None)], "doc_id long, text string, domain string")
    out = mixing_rates(table, table, {"a": 0.5, "b": 0.5}).collect()
    tokens = [sum(r["tokens"] * r["rate"] * r["shares"][i] for r in out) for i in (0, 1)]
    assert tokens == pytest.approx([5000, 5000], rel=0.02)
    assert mixing_rates(table.limit(0), table, {"a": 1, "b": 1}).count() == 0


def test_copies_do_not_fill_the_mixing_sample(spark):
    texts = spark.range(300).select(F.concat(F.lit("text "), F.col("id")).alias("text"))
    first, *others = [r["text"] for r in texts.orderBy(F.xxhash64("text")).collect()]
    rows = list(enumerate([(first, "a")] * 300 + [(t, "b") for t in others]))
    table = spark.createDataFrame([(i, *r) for i, r in rows], "doc_id long, text string, domain string")
    shares, _ = domain_weights(table, table, ["a", "b"], "text", "domain", 100)
    assert np.exp(shares) == pytest.approx([0.5, 0.5], abs=0.2)


def test_toxicity_learns_and_scores_all_rows(spark):
    rng = random.Random(2)
    texts = [" ".join(words(rng, 40) + ["you", "idiot"] * (i % 3 == 0)) for i in range(300)]
    table = spark.createDataFrame([(i, t, int(i % 3 == 0)) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    model = fit_toxicity(table, table.select("doc_id", "toxic"), trees=3)
    odd = spark.createDataFrame([(1, "you IDIOT", 1), (2, None, 0), (3, "", 0), (4, "a calm line", 0)], "doc_id long, text string, probability int")
    score = {r["doc_id"]: r["score"] for r in model.score(odd).collect()}
    assert score[1] > 0.7 > max(score[2], score[3], score[4])
    assert fit_toxicity(table, table.limit(0)).score(odd).agg(F.max("score")).first()[0] == 0.0


def test_toxicity_learns_words_that_no_list_has(spark):
    rng = random.Random(12)
    # Made-up words of a made-up language; half of the toxic ones appear with other endings.
    texts = [" ".join(words(rng, 40 - (i % 4 == 0)) + [f"grumpel{rng.choice('abcdef')}"] * (i % 4 == 0)) for i in range(1200)]
    table = spark.createDataFrame([(i, t, int(i % 4 == 0)) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    model = fit_toxicity(table, table.select("doc_id", "toxic"), trees=3)
    odd = spark.createDataFrame([(1, "w3 w5 grumpelx w9"), (2, "w3 w5 w9"), (3, None)], "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in model.score(odd).collect()}
    assert score[1] > 0.7 > 0.3 > max(score[2], score[3])


def test_vector_searches_match_brute_force(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(600, 12))
    x[50:90] = x[200]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(600, None), (601, [float("nan")] * 12), (602, [0.0] * 12), (5, x[5].tolist())]
    vectors = clean_vectors(spark.createDataFrame(rows, "key long, vector array<double>"), "key", "vector")
    found: dict = {}
    for r in nearest_neighbours(vectors, F.col("key") % 100 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["key"])
    hits = 0
    for q, keys in found.items():
        near = [int(i) for i in np.lexsort((np.arange(600), ((x - x[q]) ** 2).sum(axis=1))) if i != q][:10]
        hits += len(set(near) & set(keys))
    assert len(found) == 6 and hits >= 54
    assert found[200] == list(range(50, 60))
    whole = vectors.withColumn("vector", F.transform("vector", lambda v: F.floor(v * 1024).cast("double")))
    z = np.vstack([np.floor(x * 1024), np.zeros((3, 12))]).astype(int)
    best: dict = {}
    for r in top_products(whole, F.col("key") % 100 == 0).orderBy("query_id", "rank").collect():
        best.setdefault(r["query_id"], []).append((r["key"], r["score"]))
    for q in range(0, 600, 100):
        order = [int(i) for i in np.lexsort((np.arange(603), -(z @ z[q]))) if i not in (q, 600, 601)][:10]
        assert best[q] == [(i, int(z[i] @ z[q])) for i in order]


def test_licences(spark):
    text = "Intro. Released under\n the MIT license!  More. licensed under the Apache License, version 2.0"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "the license")], "doc_id long, text string")
    assert [(r["doc_id"], r["license"]) for r in scan_licenses(rows).collect()] == [(1, "MIT"), (1, "Apache-2.0")]
    assert aligned("a x b c".split(), "a b y c b".split()) == [(0, 0), (2, 1), (3, 3)]


def test_licences_are_told_apart():
    known = {name: prepare(text) for name, text in TEMPLATES.items()}

    def names(text):
        return [hit[0] for hit in find_licenses(text, known, 0.8)]

    header = (
        "Tool is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General Public License as published "
        "by the Free Software Foundation, either version {1} of the License, or (at your option) any later version. Tool is distributed in "
        "the hope that it will be useful, but WITHOUT ANY WARRANTY. See the GNU {0}General Public License for more details."
    )
    assert names(header.format("", "3")) == ["GPL-3.0 (header)"]
    assert names(header.format("", "2")) == ["GPL-2.0 (header)"]
    assert names(header.format("Lesser ", "2.1")) == ["LGPL-2.1 (header)"]
    assert names(header.format("Affero ", "3")) == ["AGPL-3.0 (header)"]
    assert names("This work is licensed under the GNU Lesser General Public License, version 3") == ["LGPL-3.0"]
    assert names("This work is licensed under the GNU General Public License, version 2") == ["GPL-2.0"]
    assert names("Released under the BSD License") == ["BSD"]
    assert names("Released under the Foo License") == []
    assert names("// SPDX-License-Identifier: MIT\nint main()") == ["MIT (identifier)"]
    assert names("# SPDX-License-Identifier: GPL-3.0-or-later") == ["GPL-3.0 (identifier)"]
    assert names("The MIT License (MIT)") == ["MIT (title)"]
    assert names("See the Apache License 2.0.") == ["Apache-2.0 (name)"]
    assert names("Boost Software License - Version 1.0") == ["BSL-1.0"]
    assert names("Eclipse Public License, version 2.0") == ["EPL-2.0"]
    assert names("Released under the MIT License. " * 3) == ["MIT"] * 3
    assert names("It is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.") == ["CC-BY-SA-3.0 (notice)"]
    for name, text in TEMPLATES.items():
        assert names(f"Before it. {text.replace('*', '')} and after.") == [name]


def test_archives_round_trip(spark, tmp_path):
    large = "<p>é</p>" * 200
    pages = [(1, "http://a/\r\nX: 1", large), (2, None, large), (3, "http://b", "small"), (4, "http://c", None), (5, "http://d", "WARC/1.1\r\n\r\n")]
    queries.register_warc(spark)
    queries.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    read = spark.read.format("warc").load(str(tmp_path / "w"))
    rows = {r["record_id"]: r for r in read.collect()}
    assert rows["urn:page:1"]["record_type"] == "revisit" and rows["urn:page:1"]["refers_to"] == "urn:page:2"
    assert rows["urn:page:1"]["payload_length"] == len(large.encode())
    assert bytes(rows["urn:page:2"]["payload"]).decode() == large and bytes(rows["urn:page:4"]["payload"]) == b""
    assert bytes(rows["urn:page:5"]["payload"]) == b"WARC/1.1\r\n\r\n"
    assert read.where("record_type = 'revisit'").count() == 1


def test_damaged_payloads_show_in_the_list_of_records(spark, tmp_path):
    pages = [(1, "http://a", "<p>first</p>"), (2, "http://b", "<p>second</p>")]
    queries.register_warc(spark)
    queries.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "w"))
    for file in (tmp_path / "w").glob("*.warc"):  # damaged on purpose
        file.write_bytes(file.read_bytes().replace(b"<p>second", b"<p>sec?nd"))
    got = {r["page_id"]: (r["payload_bytes"], r["payload_digest"]) for r in queries.archived_records(spark, str(tmp_path / "w")).collect()}
    assert got == {1: (12, hashlib.sha1(b"<p>first</p>").hexdigest()), 2: (13, hashlib.sha1(b"<p>sec?nd</p>").hexdigest())}
