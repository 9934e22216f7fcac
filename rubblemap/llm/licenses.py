"""Licence notices in texts, found by patience alignment with templates.

Words that occur once in both the text and the template are anchors.  The
longest run of anchors in the same order is kept, and the gaps between them are
aligned in the same way.  The share of the template's words that are aligned is
its coverage.  Words that tell licences apart, such as names and versions, must
agree as well.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rubblemap.llm.frames import small_batches
from rubblemap.sources.layers import read_table

# Licence identifiers and the names by which notices call them.
NAMES = (
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD", "the BSD License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("MPL-1.1", "the Mozilla Public License, version 1.1"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    ("EPL-1.0", "the Eclipse Public License, version 1.0"),
    ("EPL-2.0", "the Eclipse Public License, version 2.0"),
    ("GPL", "the GNU General Public License"),
    ("LGPL", "the GNU Lesser General Public License"),
    ("AGPL", "the GNU Affero General Public License"),
    *((f"GPL-{v}.0", f"the GNU General Public License, version {v}") for v in (1, 2, 3)),
    ("LGPL-2.0", "the GNU Library General Public License, version 2"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3"),
    ("CC0-1.0", "CC0 1.0"),
    *(
        (f"CC-{short}-{v}", f"{name} {v}")
        for short, long in (
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
        for v in ("2.0", "2.5", "3.0", "4.0")
        for name in (f"CC {short}", f"a Creative Commons {long}")
    ),
)
FREE = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License"
EITHER = FREE + " as published by the Free Software Foundation, either version {} of the License"
NOTICES = (
    *((license, f"{lead} under {name}") for license, name in NAMES for lead in ("Licensed", "Released", "This work is licensed")),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((kind + "GPL", FREE.format(word)) for kind, word in (("", ""), ("L", "Lesser "), ("A", "Affero "))),
    *((f"GPL-{v}.0", EITHER.format("", v)) for v in (1, 2, 3)),
    ("LGPL-2.1", EITHER.format("Lesser ", "2.1")),
    ("LGPL-3.0", EITHER.format("Lesser ", "3")),
    ("AGPL-3.0", EITHER.format("Affero ", "3")),
    # Whole licences; the files are named after them.
    *sorted((f.name[:-4], f.read_text("utf-8")) for f in files("rubblemap.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")),
)
TELLING = frozenset(
    "apache mit isc bsd mozilla eclipse gnu lesser library affero cc0 nc sa nd attribution "
    "noncommercial sharealike noderivatives noderivs 1 2 3 4 5".split()
)
WHOLE = 60  # templates of more words are whole licences
TITLE = 12  # words of a whole licence that may hold its title
LEAST = 0.8
WORD = re.compile(r"[^\W_]+")


def _longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest run of pairs, sorted by their first part, that grows in the second."""
    ends: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(ends, j)
        before.append(last[pile - 1] if pile else -1)
        ends[pile : pile + 1] = [j]
        last[pile : pile + 1] = [k]
    run, k = [], last[-1] if last else -1
    while k >= 0:
        run.append(pairs[k])
        k = before[k]
    return run[::-1]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Positions (in ``a``, in ``b``) of aligned words, growing in both."""
    found = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            found.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            found.append((i_end, j_end))
        once_a = {w for w, n in Counter(a[i:i_end]).items() if n == 1}
        once = {w for w, n in Counter(b[j:j_end]).items() if n == 1} & once_a
        place = {w: k for k, w in enumerate(b[j:j_end], j) if w in once}
        anchors = _longest_increasing([(k, place[w]) for k, w in enumerate(a[i:i_end], i) if w in once])
        if anchors:
            found += anchors
            edges = [(i - 1, j - 1), *anchors, (i_end, j_end)]
            gaps += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:]) if r > p + 1 and s > q + 1]
    return sorted(found)


def _words(text: str) -> list[str]:
    return [_plain(w) for w in WORD.findall(text)]


def _plain(word: str) -> str:
    """In lower case, and a version such as v3 without its letter."""
    word = word.lower()
    return word[1:] if word[0] == "v" and word[1:].isdigit() else word


def _agrees(words: list[str], template: list[str], pairs: list[tuple[int, int]]) -> bool:
    """Whether no telling word is left over on either side of an alignment.  Of a
    whole licence only the title counts, and it may be missing."""
    whole = len(template) > WHOLE
    if whole:
        pairs = [pair for pair in pairs if pair[1] < TITLE]
        if not pairs:
            return True
    in_text, in_template = {i for i, _ in pairs}, {j for _, j in pairs}
    first, last = (pairs[0][1], pairs[-1][1] + 1) if whole else (0, len(template))
    return not (
        any(words[i] in TELLING and i not in in_text for i in range(pairs[0][0], pairs[-1][0]))
        or any(template[j] in TELLING and j not in in_template for j in range(first, last))
    )


def find_notices(text: str, notices: list[tuple[str, list[str]]], least: float = LEAST) -> list[tuple[str, int, int, float]]:
    """(licence, start, end, coverage) of every notice in a text, in characters.

    A notice is looked for around each place where enough of its words lie within
    half its length more than it has itself; whole licences are tried at every
    eighth of their length.  Of overlapping finds the one with the most aligned
    words, less those that its template has besides, stays."""
    spots = [m.span() for m in WORD.finditer(text)]
    words = [_plain(text[s:e]) for s, e in spots]
    held = set(words)
    found = []
    for name, template in notices:
        if len(words) < least * len(template) or sum(w in held for w in template) < least * len(template):
            continue
        wanted, reach = set(template), len(template) * 3 // 2 + 1
        stride = len(template) // 8 if len(template) > WHOLE else 1
        marks = [i for i, w in enumerate(words) if w in wanted]
        k = 0
        while k < len(marks):
            end = bisect_left(marks, marks[k] + reach)
            part = words[marks[k] : marks[k] + reach]
            pairs = align(part, template) if end - k >= least * len(template) else []
            if len(pairs) >= least * len(template):
                first, last = marks[k] + pairs[0][0], marks[k] + pairs[-1][0]
                if not _agrees(part, template, pairs):
                    # A whole licence of another title must not match from behind the title.
                    k = bisect_left(marks, last + 1 if len(template) > WHOLE else marks[k] + stride)
                    continue
                found.append(((2 * len(pairs) - len(template), len(pairs)), len(pairs) / len(template), name, first, last))
            k = bisect_left(marks, marks[k] + stride)
    kept: list[tuple[str, int, int, float]] = []
    taken: list[tuple[int, int]] = []
    for _, coverage, name, first, last in sorted(found, key=lambda x: (-x[0][0], -x[0][1], x[4] - x[3], x[3], x[2])):
        at = bisect_left(taken, (first, last))
        if (at == 0 or taken[at - 1][1] < first) and (at == len(taken) or taken[at][0] > last):
            taken.insert(at, (first, last))
            kept.append((name, spots[first][0], spots[last][1], coverage))
    return sorted(kept, key=lambda x: x[1])


def scan_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, least: float = LEAST) -> DataFrame:
    """(doc_id, license, start, end, coverage): a row for each notice found.

    ``docs`` has doc_id and text.  At least the share ``least`` of a notice's words
    must align.  Texts without a notice, NULL ones among them, give no row."""
    small_batches(docs.sparkSession)
    templates = [(name, _words(text)) for name, text in notices]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id, *notice)
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                for notice in find_notices(text or "", templates, least)
            ]
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64()]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.record_batch(columns, ["doc_id", "license", "start", "end", "coverage"])

    schema = "doc_id long, license string, start long, end long, coverage double"
    return docs.selectExpr("cast(doc_id as long) AS doc_id", "text").mapInArrow(scan, schema)


def scan_licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the stored documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
