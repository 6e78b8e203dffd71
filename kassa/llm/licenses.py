"""Licence scans: passages of a text compared with licence templates.

Templates are the full texts of common licences, their standard headers and the
notices by which texts name them.  Lines, paragraphs and, wherever they begin,
windows of a template's length are normalised to words and compared with it by
the Dice coefficient of their sets of word pairs.  Most texts share too few
pairs with any template and are not searched.  SPDX lines are read as they are.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from importlib import resources
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.config import table_path
from kassa.llm.frames import spans, text_slices

SIMILARITY = 0.8
WORD = re.compile(r"[^\W_]+")

# Licence identifiers and the notices by which texts usually name them.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed
with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
]
NOTICES += [
    ("MIT", "under the MIT License"), ("Apache-2.0", "under the Apache License, Version 2.0"), ("Apache-2.0", "under the Apache License 2.0"),
    ("Apache-2.0", "under the Apache 2.0 License"), ("MPL-2.0", "under the Mozilla Public License, version 2.0"),
    ("MIT", """The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""),
]
for short, name, version in [
    ("GPL", "", "1"), ("GPL", "", "2"), ("GPL", "", "3"), ("LGPL", "Library", "2"), ("LGPL", "Lesser", "2.1"), ("LGPL", "Lesser", "3"), ("AGPL", "Affero", "3"),
]:
    full = f"GNU {name} General Public License"
    NOTICES += [(f"{short}-{version if '.' in version else version + '.0'}", text) for text in (
        f"This work is licensed under the {full}, version {version}.", f"under the {full}, version {version}", f"under the {full} v{version}",
        f"under version {version} of the {full}", f"under the {short}v{version}", f"under the terms of the {full}, version {version}",
        f"""This program is free software: you can redistribute it and/or modify it under the terms of the {full} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.""",
        f"""This library is free software; you can redistribute it and/or modify it under the terms of the {full} as published by
the Free Software Foundation; version {version} of the License.""",
    )]
# Terms of the Creative Commons licences: short names and the names in their notices.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for terms, name in CREATIVE_COMMONS.items():
    for version, kind in [("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")]:
        named = name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")
        NOTICES += [(f"CC-{terms}-{version}", text) for text in (
            f"Licensed under CC {terms} {version}.", f"This work is licensed under CC {terms} {version}.", f"under CC {terms} {version}",
            *(f"licensed under {article} Creative Commons {named} {version} {end}" for article in ("a", "the") for end in (f"{kind} License", "License")),
        )]

# An SPDX line, whose expression names its licences exactly.
SPDX_ID = r"[a-z0-9][a-z0-9.+-]*"
SPDX = re.compile(rf"SPDX-License-Identifier:[ \t]*\(*({SPDX_ID}(?:\)*[ \t]+(?:and|or|with)[ \t]+\(*{SPDX_ID})*)", re.IGNORECASE)
# Section 13 of the GNU Affero licence, in which its text differs from that of the GNU General Public License.
AFFERO = """13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently offer all users
interacting with it remotely through a computer network (if your version supports such interaction) an opportunity to receive the Corresponding
Source of your version by providing access to the Corresponding Source from a network server at no charge, through some standard or customary
means of facilitating copying of software. This Corresponding Source shall include the Corresponding Source for any work covered by version 3
of the GNU General Public License that is incorporated pursuant to the following paragraph.
Notwithstanding any other provision of this License, you have permission to link or combine any covered work with a work licensed under version 3
of the GNU General Public License into a single combined work, and to convey the resulting work. The terms of this License will continue to apply
to the part which is the covered work, but the work with which it is combined will remain governed by version 3 of the GNU General Public License.
"""


def full_texts() -> list[tuple[str, str]]:
    """Identifier and full text of the common licences."""
    files = (f for f in resources.files("kassa.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt"))
    texts = {f.name[:-4]: f.read_text(encoding="utf-8") for f in files}
    general = texts["GPL-3.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL")
    texts["AGPL-3.0"] = general[: general.index("13. Use with the GNU Affero")] + AFFERO + general[general.index("14. Revised Versions") :]
    return sorted(texts.items())


NOTICES += full_texts()


def word_pairs(text: str) -> frozenset[tuple[str, str]]:
    """Pairs of neighbouring words, letters and digits alone, in lower case."""
    words = WORD.findall(text.lower())
    return frozenset(zip(words, words[1:]))


class Templates:
    """Templates ordered by size."""

    def __init__(self, notices: list[tuple[str, str]], similarity: float) -> None:
        self.similarity = similarity
        sized = sorted(((word_pairs(text), name, len(WORD.findall(text)) - 1) for name, text in notices), key=lambda t: (len(t[0]), t[1]))
        self.known = [(pairs, name) for pairs, name, _ in sized]
        self.names = {name.lower(): name for _, name in self.known}
        self.lengths = [length for *_, length in sized]
        self.sizes = [len(pairs) for pairs, _ in self.known]
        self.pairs = frozenset().union(*(pairs for pairs, _ in self.known))
        self.numbers = {word: i for i, word in enumerate(sorted({w for pair in self.pairs for w in pair}))}
        coded = [np.array([self.numbers[a] * len(self.numbers) + self.numbers[b] for a, b in pairs], dtype=np.int64) for pairs, _ in self.known]
        self.codes = np.unique(np.concatenate(coded))
        self.holds = np.zeros((len(self.codes), len(coded)), dtype=bool)
        for template, codes in enumerate(coded):
            self.holds[np.searchsorted(self.codes, codes), template] = True
        self.holders = np.nonzero(self.holds)[1]  # the templates of pair p: holders[starts[p] : starts[p + 1]]
        self.starts = np.r_[0, np.cumsum(self.holds.sum(axis=1))]

    def possible(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of each pair of ``words``, -1 if no template has it, and the templates that some passage of them could reach."""
        numbers = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        codes = np.where((numbers[:-1] < 0) | (numbers[1:] < 0), -1, numbers[:-1] * len(self.numbers) + numbers[1:])
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        pairs = np.where(self.codes[at] == codes, at, -1)
        found = np.unique(pairs[pairs >= 0])
        holders = self.holders[spans(self.starts[found], self.starts[found + 1] - self.starts[found])]
        common = np.bincount(holders, minlength=len(self.sizes))
        return pairs, np.flatnonzero(common * (2 - self.similarity) >= self.similarity * np.array(self.sizes) - 1e-9)

    def windows(self, pairs: np.ndarray, before: np.ndarray, template: int) -> Iterator[tuple[float, int, int]]:
        """Dice coefficient, first and last word of the windows of a template's length that are similar to it.

        ``before`` is the position at which each pair stood last.  A pair counts
        once in a window: in those that begin after that position.  Of windows
        that begin within half a length of each other the best is returned.
        """
        length, count = self.lengths[template], len(pairs)
        place = np.arange(count)
        first = np.maximum(before + 1, np.maximum(place - length + 1, 0))
        known = (pairs >= 0) & self.holds[pairs, template]
        distinct, common = (
            np.cumsum(np.bincount(first[use], minlength=count + 1) - np.bincount(place[use] + 1, minlength=count + 1))[:count] for use in (slice(None), known)
        )
        dice = 2 * common / (distinct + self.sizes[template])
        starts = np.flatnonzero(dice >= self.similarity)
        cells = starts // max(1, length // 2)
        order = np.lexsort((starts, -dice[starts], cells))
        for start in starts[order[np.flatnonzero(np.diff(cells[order], prepend=-1))]].tolist():
            yield float(dice[start]), start, min(start + length, count)

    def best(self, text: str) -> tuple[float, str] | None:
        """The most similar template at or above the similarity: Dice coefficient and licence."""
        pairs = word_pairs(text)
        ratio = self.similarity / (2 - self.similarity)
        start, stop = bisect_left(self.sizes, len(pairs) * ratio - 1e-9), bisect_right(self.sizes, len(pairs) / ratio + 1e-9)
        if start == stop or not pairs or self.pairs.isdisjoint(pairs):
            return None
        found = max((2 * len(pairs & known) / (len(pairs) + len(known)), name) for known, name in self.known[start:stop])
        return found if found[0] >= self.similarity else None


def _passages(text: str) -> Iterator[tuple[int, str]]:
    """Each line, and each paragraph of several lines, with the number of its first line."""
    start, paragraph = 0, []
    for number, line in enumerate([*text.split("\n"), ""]):
        if line.strip():
            yield number, line
            start = start if paragraph else number
            paragraph.append(line)
        else:
            if len(paragraph) > 1:
                yield start, " ".join(paragraph)
            paragraph = []


class Span(NamedTuple):
    """A passage similar to a template: its first and last word, and the template's number if that is known."""

    start: int
    stop: int
    dice: float
    license: str
    template: int = -1


def _clearest(similar: list[Span], said: Callable[[Span, int], bool]) -> Iterator[Span]:
    """Spans without those that are more similar to another licence or a part of its text.

    Two spans are about the same passage if they share half of their words.
    ``said`` tells whether a template says all that a shorter span says.
    """
    similar.sort()
    worse, active = set(), []
    for i, new in enumerate(similar):
        active = [j for j in active if similar[j].stop >= new.start]
        for j in active:
            old = similar[j]
            if old.license == new.license:
                continue
            if 2 * (min(new.stop, old.stop) - new.start + 1) >= max(new.stop, old.stop) - old.start + 1:
                worse.add(i if (new.dice, new.stop - new.start, new.license) < (old.dice, old.stop - old.start, old.license) else j)
            elif new.stop <= old.stop and said(new, old.template):
                worse.add(i)
            elif old.start == new.start and said(old, new.template):
                worse.add(j)
        active.append(i)
    return (span for i, span in enumerate(similar) if i not in worse)


def named_licenses(text: str, templates: Templates) -> dict[str, tuple[float, int]]:
    """Each licence that a text names, with the best similarity and the first line of that passage."""
    found: dict[str, tuple[float, int]] = {}

    def add(name: str, dice: float, line: int) -> None:
        found[name] = max(found.get(name, (0.0, 0)), (dice, -line))

    lower = text.lower()
    for match in SPDX.finditer(text) if "spdx-license-identifier" in lower else ():
        line = text.count("\n", 0, match.start())
        for licence in re.findall(SPDX_ID, re.sub(r"(?i)\bwith[ \t]+\S+|\b(and|or)(?=[ \t])", " ", match[1]), re.IGNORECASE):
            licence = re.sub(r"(?i)(-only|-or-later|\+)?[.-]*$", "", licence)
            add(templates.names.get(licence.lower(), licence), 1.0, line)

    pairs, possible = templates.possible(WORD.findall(lower))
    if len(possible):
        lines = [WORD.findall(line.lower()) for line in text.split("\n")]
        starts = np.cumsum([0, *map(len, lines)])
        own: dict[str, int] = {}
        numbers = np.array([own.setdefault(w, len(own)) for words in lines for w in words], dtype=np.int64)
        codes = numbers[:-1] * len(own) + numbers[1:]
        order = np.argsort(codes, kind="stable")
        before = np.full(len(codes), -1)
        again = np.flatnonzero(codes[order[1:]] == codes[order[:-1]])
        before[order[again + 1]] = order[again]
        similar = [Span(start, stop, dice, templates.known[t][1], t) for t in possible.tolist() for dice, start, stop in templates.windows(pairs, before, t)]
        for line, passage in _passages(text):
            if match := templates.best(passage):
                start = int(starts[line])
                similar.append(Span(start, start + len(WORD.findall(passage)) - 1, *match))

        def said(span: Span, template: int) -> bool:
            part = pairs[span.start : span.stop]
            return template >= 0 and bool((part >= 0).all() and templates.holds[part, template].all())

        for span in _clearest(similar, said):
            add(span.license, span.dice, int(np.searchsorted(starts, span.start, side="right")) - 1)
    return {name: (dice, -line) for name, (dice, line) in found.items()}


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, license, dice, line`` for each licence that a text (``doc_id``, ``text``) names.

    ``dice`` is the best similarity of a passage to a template of the licence and
    ``line`` the first line of that passage, from 0.  A passage counts for its
    most similar template alone.  Texts without a licence, and null texts, give no
    row; repeated rows give repeated results.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(notices, similarity)
        for batch in text_slices(batches, "text"):
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                rows += [(doc, name, dice, line) for name, (dice, line) in sorted(named_licenses(text.as_py() or "", templates).items())]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.float64(), pa.int32()))], names=["doc_id", "license", "dice", "line"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, license string, dice double, line int")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licences named in the ``documents`` table."""
    return find_licenses(spark.read.parquet(table_path(tables, "documents")))
