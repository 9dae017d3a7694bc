"""Finding licence texts and notices in documents by patience alignment.

A template and a stretch of text are aligned on the words that occur exactly
once in both: the longest run of them in the same order (a longest
increasing subsequence) is fixed, and the gaps in between are aligned in the
same way.  The share of template words that find a partner is the coverage.

Where to align follows from counting: a hit may miss only so many template
words, so one of that many plus one rarest words must be present; of the
words that tell licences apart, all must.  Texts without them are done after
one look at their words.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

COVERAGE = 0.8

_GNU = (
    "free software you can redistribute it and/or modify it under the terms of the *GNU {}General Public License* as published by "
    "the Free Software Foundation, either *version {} of* the License, or (at your option) any later version"
)
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_CONDITIONS = (
    _BSD + " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the "
)

# Common notices, titles and short licences by SPDX identifier.  Words between
# asterisks tell a licence from others: a hit has them, side by side.
TEMPLATES = {
    "Apache-2.0": "Licensed under the *Apache License, Version 2.0*",
    "Apache-2.0 (title)": "*Apache License Version 2.0*, January 2004",
    "Apache-2.0 (name)": "*Apache License 2.0*",
    "MIT": "Released under the *MIT License*",
    "MIT (title)": "The *MIT License (MIT)*",
    "BSL-1.0": "*Boost Software License*, Version *1.0*",
    "EPL-1.0": "*Eclipse Public License* v *1.0*",
    "EPL-2.0": "*Eclipse Public License* v *2.0*",
    "BSD": "Released under the *BSD License*",
    "MPL-2.0": "This Source Code Form is subject to the terms of the *Mozilla Public License, v. 2.0*",
    "MPL-2.0 (title)": "*Mozilla Public License Version 2.0* 1. Definitions",
    "BSD (opening)": _BSD,
    "BSD-2-Clause": _BSD_CONDITIONS + "*distribution. THIS SOFTWARE IS* PROVIDED BY",
    "BSD-3-Clause": (
        _BSD_CONDITIONS + "distribution. 3. *Neither the name* of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission"
    ),
    "MIT (full text)": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to use, "
        "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "Unlicense": (
        "This is free and *unencumbered software* released into the public domain. Anyone is free to copy, modify, publish, use, "
        "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose"
    ),
    "CC0-1.0": "has waived all copyright and related or neighboring rights to this work",
    "CC0-1.0 (title)": "*CC0 1.0* Universal",
}
for _name, _kind, _version, _date in (
    ("GPL-2.0", "", "2", "June 1991"),
    ("GPL-3.0", "", "3", "29 June 2007"),
    ("LGPL-2.0", "Library ", "2", "June 1991"),
    ("LGPL-2.1", "Lesser ", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser ", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero ", "3", "19 November 2007"),
):
    TEMPLATES[_name] = f"This work is licensed under the *GNU {_kind}General Public License, version {_version}*"
    TEMPLATES[f"{_name} (header)"] = _GNU.format(_kind, _version)
    TEMPLATES[f"{_name} (title)"] = f"*GNU {_kind}General Public License Version {_version}, {_date}*"
for _name, _words in (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        TEMPLATES[f"CC-{_name}-{_version}"] = f"Licensed under *CC {_name} {_version}*"
        TEMPLATES[f"CC-{_name}-{_version} (notice)"] = f"licensed under a *Creative Commons {_words} {_version}*"

# The line that names a licence in the head of a source file.
for _name in sorted({name.split(" ")[0] for name in TEMPLATES} - {"BSD"} | {"MIT-0", "0BSD", "Zlib"}):
    TEMPLATES[f"{_name} (identifier)"] = f"*SPDX-License-Identifier: {_name}*"

_WORDS = re.compile(r"\w+")


class Template(NamedTuple):
    words: list[str]
    phrases: list[range]  # places of the words that a hit must have side by side


def prepare(text: str) -> Template:
    words: list[str] = []
    phrases = []
    for n, part in enumerate(text.split("*")):
        start = len(words)
        words += [w.lower() for w in _WORDS.findall(part)]
        if n % 2:
            phrases.append(range(start, len(words)))
    return Template(words, phrases)


def aligned(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions with equal words, rising in both lists."""
    pairs: list[tuple[int, int]] = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        i, i_end, j, j_end = todo.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            pairs.append((i_end, j_end))
        once_a, once_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        at_b = {w: k for k, w in enumerate(b[j:j_end], j) if once_b[w] == 1}
        both = [(k, at_b[w]) for k, w in enumerate(a[i:i_end], i) if once_a[w] == 1 and w in at_b]
        chain = longest_rising(both)
        if chain:
            pairs += chain
            for (p, q), (p_end, q_end) in zip([(i - 1, j - 1), *chain], [*chain, (i_end, j_end)], strict=True):
                todo.append((p + 1, p_end, q + 1, q_end))
    return sorted(pairs)


def longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second numbers rise, by patience sorting."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for n, (_, q) in enumerate(pairs):
        pile = bisect_left(tops, q)
        before.append(ends[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [q]
        ends[pile : pile + 1] = [n]
    chain, n = [], ends[-1] if ends else -1
    while n >= 0:
        chain.append(pairs[n])
        n = before[n]
    return chain[::-1]


def find_licenses(text: str, templates: Mapping[str, Template], coverage: float) -> list[tuple[str, float, int, int]]:
    """(licence, coverage, start, end) of every hit, with character offsets; the best licence of each stretch."""
    spans = [m.span() for m in _WORDS.finditer(text)]
    words = [text[s:e].lower() for s, e in spans]
    here = set(words)
    places: dict[str, list[int]] | None = None
    hits = []
    for name, (template, phrases) in templates.items():
        needed = [i for phrase in phrases for i in phrase]
        if any(template[i] not in here for i in needed):
            continue
        n = len(template)
        may_miss = int(n * (1 - coverage) + 1e-9)
        if sum(w not in here for w in template) > may_miss:
            continue
        if places is None:
            places = {}
            for at, w in enumerate(words):
                places.setdefault(w, []).append(at)
        rare = sorted(needed or range(n), key=lambda i: len(places.get(template[i], ())))[: 1 if needed else may_miss + 1]
        last = -1
        for begin, at in sorted({(at - i - n // 2, at) for i in rare for at in places.get(template[i], ())}):
            if at <= last:  # inside the previous hit
                continue
            begin = max(begin, last + 1)
            pairs = aligned(template, words[begin : begin + 2 * n])
            partner = dict(pairs)
            told = all(i in partner and partner[i] - i == partner.get(phrase[0], -1) - phrase[0] for phrase in phrases for i in phrase)
            if told and len(pairs) >= coverage * n - 1e-9:
                first, last = begin + pairs[0][1], begin + pairs[-1][1]
                hits.append((len(pairs) / n, len(pairs), name, first, last))
    chosen: list[tuple[str, int, int, float]] = []
    # The template that explains most words tells most about a stretch.
    for share, _, name, first, last in sorted(hits, key=lambda h: (-h[1], -h[0], h[2], h[3])):
        if all(last < a or first > b for _, a, b, _ in chosen):
            chosen.append((name, first, last, share))
    return [(name, share, spans[a][0], spans[b][1]) for name, a, b, share in sorted(chosen, key=lambda c: c[1])]


def scan_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, license, coverage, start, end): one row for each licence text found, none for other documents.

    Matching ignores case, punctuation and line breaks.  Null and empty
    texts contain no licence; repeated rows are reported each.
    """
    prepared = {name: prepare(text) for name, text in templates.items()}

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, *hit) for i, t in zip(batch["doc_id"], batch["text"], strict=True) if t for hit in find_licenses(t, prepared, coverage)]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "coverage", "start", "end"]).astype({"doc_id": "Int64"})

    kept = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    return kept.mapInPandas(scan, "doc_id long, license string, coverage double, start int, end int")
