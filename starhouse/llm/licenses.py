"""Finding licence texts and notices in documents by patience alignment.

Words that occur once in the template and once in a passage anchor the
alignment. The longest sequence of anchors in the same order in both is kept,
and the gaps between them are aligned the same way. The share of the template's
words that found a partner is its coverage, so notices with changed, missing or
added words are still found. Words that tell one licence from its kin (name,
version, restrictions) must be among those aligned. Where passages of several
templates overlap, the one with the most aligned words stays.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .shipping import share_code

_BSD_START = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
_BSD_THIRD = " 3. {Neither} the name of the copyright holder nor the names of its contributors may be used to {endorse} or {promote} products derived from this software without specific prior written permission."
_BSD_END = " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
_MIT_START = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"
_MIT_END = ", subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
_ISC_START = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
_ISC_END = " THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
# GNU licences: identifier, the word before "General", version, date of the text.
_GNU = [
    ("GPL-2.0", "", "2", "June 1991"), ("GPL-3.0", "", "3", "29 June 2007"), ("LGPL-2.0", "{Library} ", "2", "June 1991"),
    ("LGPL-2.1", "{Lesser} ", "2.1", "February 1999"), ("LGPL-3.0", "{Lesser} ", "3", "29 June 2007"),
    ("AGPL-3.0", "{Affero} ", "3", "19 November 2007"),
]
_CC = {
    "BY": "Attribution", "BY-SA": "Attribution-{ShareAlike}", "BY-ND": "Attribution-{NoDerivatives}",
    "BY-NC": "Attribution-{NonCommercial}", "BY-NC-SA": "Attribution-{NonCommercial}-{ShareAlike}",
    "BY-NC-ND": "Attribution-{NonCommercial}-{NoDerivatives}",
}
# Notices and texts of common licences, by SPDX identifier; telling words in braces.
# The long GNU, Apache and Mozilla texts are known by their headings.
TEMPLATES = [
    ("MIT", "Released under the {MIT} License."),
    ("MIT", _MIT_START),
    ("MIT", _MIT_START + _MIT_END),
    ("Apache-2.0", "Licensed under the {Apache} License, Version {2.0}."),
    ("Apache-2.0", "{Apache} License Version {2.0}, January 2004"),
    ("BSD-2-Clause", "Licensed under the {BSD} {2-Clause} License."),
    ("BSD-3-Clause", "Licensed under the {BSD} {3-Clause} License."),
    ("BSD-2-Clause", _BSD_START + _BSD_END),
    ("BSD-3-Clause", _BSD_START + _BSD_THIRD + _BSD_END),
    ("ISC", "Released under the {ISC} License."),
    ("ISC", _ISC_START),
    ("ISC", _ISC_START + _ISC_END),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2.0}."),
    ("MPL-2.0", "{Mozilla} Public License Version {2.0}"),
    *((name, text) for name, kin, version, date in _GNU for text in (
        f"This work is licensed under the {{GNU}} {kin}General Public License, version {{{version}}}.",
        f"Licensed under the {{GNU}} {kin}General Public License v{{{version}}}.".replace("v{", "{v"),
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {{GNU}} {kin}General Public License as published by the Free Software Foundation, either version {{{version}}} of the License, or (at your option) any later version.",
        f"{{GNU}} {kin}General Public License Version {{{version}}}, {date}")),
    *((f"CC-{short}-{version}", text) for short, long in _CC.items() for version in ("3.0", "4.0") for text in (
        f"Licensed under {{CC}} {{{short}}} {{{version}}}.",
        f"This work is licensed under a {{Creative Commons}} {long} {{{version}}} International License.")),
]
TEMPLATES += [(name, f"SPDX-License-Identifier: {{{name}}}") for name in dict.fromkeys(name for name, _ in TEMPLATES)]
#: Each template holds one of these words; a text without them holds no template.
_MAYBE = r"(?i)licen[sc]e|permission|redistribution"
_WORD = re.compile(r"[^\W_]+(?:[.-]\d+)*")


def words_of(text: str) -> tuple[list[str], list[int], list[int]]:
    """Lower-case words and where they start and end."""
    found = list(_WORD.finditer(text))
    return [m[0].lower() for m in found], [m.start() for m in found], [m.end() for m in found]


def patience(a: list[str], b: list[str], a0: int = 0, b0: int = 0) -> list[tuple[int, int]]:
    """Index pairs of equal words, in order, aligned at words unique to both lists."""
    pairs = []
    while a and b and a[0] == b[0]:
        pairs.append((a0, b0))
        a, b, a0, b0 = a[1:], b[1:], a0 + 1, b0 + 1
    tail = 0
    while tail < min(len(a), len(b)) and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    last = [(a0 + len(a) - k, b0 + len(b) - k) for k in range(tail, 0, -1)]
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    in_a, in_b = Counter(a), Counter(b)
    at = {w: i for i, w in enumerate(a) if in_a[w] == 1}
    anchors = _longest_increasing([(at[w], j) for j, w in enumerate(b) if in_b[w] == 1 and w in at])
    if anchors:
        i0 = j0 = 0
        for i, j in [*anchors, (len(a), len(b))]:
            pairs += patience(a[i0:i], b[j0:j], a0 + i0, b0 + j0)
            if i < len(a):
                pairs.append((a0 + i, b0 + j))
            i0, j0 = i + 1, j + 1
    return pairs + last


def _longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence that rises in the first index; the second rises already."""
    ends: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for k, (i, _) in enumerate(pairs):
        p = bisect_left(ends, i)
        before.append(piles[p - 1] if p else -1)
        ends[p:p + 1], piles[p:p + 1] = [i], [k]
    out, k = [], piles[-1] if piles else -1
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


class Scanner:
    """Finds templates in texts; passages dense in a template's words are aligned with it."""

    def __init__(self, templates: list[tuple[str, str]], least_coverage: float):
        self.templates = []
        for name, text in templates:
            words, starts, _ = words_of(text)
            telling = [m.span() for m in re.finditer(r"\{[^}]*\}", text)]
            self.templates.append((name, words, {k for k, s in enumerate(starts) if any(a < s < b for a, b in telling)}))
        self.least = least_coverage

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """``(licence, coverage, start, end)`` of the best passage of every licence found."""
        words, starts, ends = words_of(text)
        index = {w: k for k, w in enumerate(dict.fromkeys(words))}
        ids = np.fromiter((index[w] for w in words), np.int64, len(words))
        found = []
        for name, template, telling in self.templates:
            if any(template[k] not in index for k in telling):
                continue
            known = np.zeros(len(index) + 1, bool)
            known[[index.get(w, -1) for w in template]] = True
            known[-1] = False
            for a, b in self._passages(known[ids], len(template)):
                pairs = patience(words[a:b], template)
                coverage = len(pairs) / len(template)
                if coverage >= self.least and telling <= {j for _, j in pairs}:
                    found.append((len(pairs), coverage, starts[a + pairs[0][0]], ends[a + pairs[-1][0]], name))
        taken: list[tuple[int, int]] = []
        best: dict[str, tuple[float, int, int]] = {}
        for _, coverage, start, end, name in sorted(found, key=lambda f: (-f[0], -f[1], f[2])):
            at = bisect_left(taken, (start, end))
            if (at and taken[at - 1][1] > start) or (at < len(taken) and taken[at][0] < end):
                continue
            taken.insert(at, (start, end))
            if name not in best or (-coverage, start) < (-best[name][0], best[name][1]):
                best[name] = coverage, start, end
        return [(name, *passage) for name, passage in best.items()]

    def _passages(self, hits: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
        """Stretches whose windows of the template's length hold enough of its words."""
        window = min(length, len(hits))
        total = np.cumsum(np.concatenate([[0], hits]))
        dense = np.flatnonzero(total[window:] - total[:-window or None] >= self.least * length * 0.8) if window else []
        k = 0
        while k < len(dense):
            first = k
            while k + 1 < len(dense) and dense[k + 1] - dense[first] <= length // 2:
                k += 1
            yield int(dense[first]), min(len(hits), int(dense[k]) + window + length // 4)
            k += 1


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: list[tuple[str, str]] | None = None, maybe: str = _MAYBE,
                  least_coverage: float = 0.8) -> DataFrame:
    """One row per input row and licence found: id, ``license``, ``coverage``, ``start``, ``end``.

    ``start`` and ``end`` are character positions of the passage that covers most
    of the template; the first of equal ones counts. Texts that are NULL, empty or
    do not match the pattern ``maybe`` (which every template must) give no row.
    Words of a template in braces must be found.
    """
    share_code(docs.sparkSession)
    rows = docs.where(F.col(text_col).rlike(maybe)).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("license", T.StringType()),
                           T.StructField("coverage", T.DoubleType()), T.StructField("start", T.LongType()),
                           T.StructField("end", T.LongType())])
    scanner = Scanner(templates or TEMPLATES, least_coverage)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, *f) for i, t in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                     for f in scanner.scan(t.as_py())]
            types = [batch.schema.field(0).type, pa.string(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[k] for f in found], t) for k, t in enumerate(types)], schema.names)

    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_col)
