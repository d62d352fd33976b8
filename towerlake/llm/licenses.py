"""Licences and licence statements in documents, found by likeness to known ones.

Each line, and each whole text, is reduced to its words and compared with every
template by the Dice coefficient over word pairs.  Two sets can only reach the
threshold if their sizes are close, so most lines meet no template at all.

Licences that are wrapped over several lines, or stand inside a longer text, are
found as passages: stretches of words, wherever they begin and end.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib.resources import files
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from towerlake.llm.corpus import read_table, small_batches, texts

LEAST = 0.8
"""Dice coefficient from which a passage counts as the licence's statement."""

# Common public statements by which a text names its licence.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the "
            "Software without restriction, including without limitation the rights to use, copy, "
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
            "and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not "
                   "use this file except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under "
                "the terms of the GNU General Public License as published by the Free Software "
                "Foundation, either version 3 of the License, or (at your option) any later "
                "version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under "
                "the terms of the GNU General Public License as published by the Free Software "
                "Foundation; either version 2 of the License, or (at your option) any later "
                "version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under "
                 "the terms of the GNU Lesser General Public License as published by the Free "
                 "Software Foundation; either version 2.1 of the License, or (at your option) any "
                 "later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under "
                 "the terms of the GNU Lesser General Public License as published by the Free "
                 "Software Foundation, either version 3 of the License, or (at your option) any "
                 "later version."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under "
                 "the terms of the GNU Affero General Public License as published by the Free "
                 "Software Foundation, either version 3 of the License, or (at your option) any "
                 "later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, "
                "v. 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose "
            "with or without fee is hereby granted, provided that the above copyright notice and "
            "this permission notice appear in all copies."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be "
                     "found in the LICENSE file."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International "
                  "License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]

_WORD = re.compile(r"\w+")


def full_texts() -> list[tuple[str, str]]:
    """Name and text of the licences that are known in full."""
    folder = files("towerlake.llm") / "license_texts"
    return [(file.name.removesuffix(".txt"), file.read_text("utf-8"))
            for file in sorted(folder.iterdir(), key=lambda f: f.name)]


def pairs(text: str) -> frozenset[tuple[str, str]]:
    """The neighbouring words of a text, in lower case and without punctuation."""
    words = _WORD.findall(text.lower())
    return frozenset(zip(words, words[1:]))


class Matcher:
    """Compares passages with templates, sorted by size so that few are tried."""

    def __init__(self, templates: list[tuple[str, str]], least: float = LEAST) -> None:
        self.least = least
        self.known = sorted(((pairs(text), name) for name, text in templates),
                            key=lambda t: (len(t[0]), t[1]))
        self.sizes = [len(p) for p, _ in self.known]
        # 2 min(a, b) / (a + b) >= least bounds b by a on both sides.
        self.stretch = (2 - least) / least
        self.longest = self.sizes[-1] * self.stretch if self.sizes else 0
        owners = defaultdict(list)
        for number, (known, _) in enumerate(self.known):
            for pair in known:
                owners[pair].append(number)
        self.owners = dict(owners)

    def best(self, passage: str) -> tuple[str, float] | None:
        """The nearest licence and its coefficient; the first by size and name on ties."""
        if passage.count(" ") < 1:
            return None
        found = pairs(passage)
        if not found or len(found) > self.longest:
            return None
        low = bisect_left(self.sizes, len(found) / self.stretch - 1e-9)
        high = bisect_right(self.sizes, len(found) * self.stretch + 1e-9)
        score, name = 0.0, ""
        for known, licence in self.known[low:high]:
            dice = 2 * len(found & known) / (len(found) + len(known))
            if dice > score:
                score, name = dice, licence
        return (name, score) if score >= self.least else None

    def _stretches(self, found: list[tuple[str, str]], known: frozenset[tuple[str, str]]
                   ) -> Iterator[tuple[int, float, int, int]]:
        """Common pairs, coefficient, first and last place of the best stretch from each start.

        A stretch gains by every known pair next to it, so the best ones begin and
        end where a run of known pairs does.  One with more than ``spare`` other
        pairs cannot reach the threshold, whatever follows.  Once the first run's
        pairs have all come again, a later start does as well.
        """
        spare = len(known) * (2 / self.least - 2) + 1e-9
        hits = [pair in known for pair in found]
        for start, hit in enumerate(hits):
            if not hit or start and hits[start - 1]:
                continue
            seen, first, common, best = set(), set(), 0, (0.0, 0, 0)
            for end in range(start, len(found)):
                pair = found[end]
                if pair in seen:
                    if len(seen) > common:
                        first.discard(pair)
                        if not first:
                            break
                    continue
                seen.add(pair)
                if hits[end]:
                    common += 1
                    if len(seen) == common:
                        first.add(pair)
                    dice = 2 * common / (len(seen) + len(known))
                    if dice > best[0]:
                        best = dice, common, end
                        if common == len(known):
                            break
                elif len(seen) - common > spare:
                    break
            if best[0] >= self.least:
                yield best[1], best[0], start, best[2]

    def passages(self, lines: list[str]) -> list[tuple[int, int, str, float]]:
        """First and last line (from 1), licence and coefficient of each passage.

        Passages do not overlap: the one with the most pairs in common with its
        template goes first, so a whole licence wins over a statement inside it.
        """
        by_line = [_WORD.findall(line.lower()) for line in lines]
        words = [word for line in by_line for word in line]
        found = list(zip(words, words[1:]))
        counts = Counter(number for pair in self.owners.keys() & set(found)
                         for number in self.owners[pair])
        matches = [(*stretch, self.known[number][1]) for number, count in counts.items()
                   if count * self.stretch >= self.sizes[number] - 1e-9
                   for stretch in self._stretches(found, self.known[number][0])]
        ends, taken, out = list(accumulate(map(len, by_line))), bytearray(len(words)), []
        for _, dice, start, end, name in sorted(matches, key=lambda m: (-m[0], -m[1], m[2:])):
            if taken.find(1, start, end + 2) < 0:
                taken[start:end + 2] = b"\1" * (end + 2 - start)
                out.append((bisect_right(ends, start) + 1, bisect_right(ends, end + 1) + 1,
                            name, dice))
        return sorted(out)

    def scan(self, text: str) -> Iterator[tuple[int, str, float]]:
        """Line number (from 1; 0 for the text as a whole), licence and coefficient.

        A passage counts for its first line, unless it is part of a line or of a
        whole text that is reported for the same licence.
        """
        lines, alone = text.split("\n"), {}
        for number, line in enumerate(lines, 1):
            if match := self.best(line):
                alone[number] = match[0]
                yield number, *match
        whole = self.best(text) if len(lines) > 1 else None
        if whole:
            yield 0, *whole
        for first, last, name, dice in self.passages(lines):
            if not (whole and whole[0] == name or first == last and alone.get(first) == name):
                yield first, name, dice


def find_licenses(documents: DataFrame, templates: list[tuple[str, str]] | None = None,
                  least: float = LEAST) -> DataFrame:
    """A row for each licence or statement: ``doc_id``, ``line``, ``license``, ``dice``.

    ``line`` counts from 1 and is the first one of a passage over several lines; 0
    means that all lines together make up the licence.
    Documents without a statement, null and empty texts have no row; repeated
    rows report their statements each; other columns are ignored.
    """
    known = TEMPLATES + full_texts() if templates is None else templates

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(known, least)
        for batch in small_batches(batches):
            rows = [(doc_id, *found) for doc_id, text in zip(
                batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                for found in matcher.scan(text)]
            yield pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                (pa.int64(), pa.int32(), pa.string(), pa.float64()))],
                names=["doc_id", "line", "license", "dice"])

    return texts(documents).mapInArrow(run, "doc_id long, line int, license string, dice double")


def license_statements(spark: SparkSession, tables: str) -> DataFrame:
    """All licence statements in the documents."""
    return find_licenses(read_table(spark, tables, "documents"))
