"""License notices in documents, by patience alignment with known texts.

Words that occur once in the text and once in the template are anchors.  The
longest run of anchors in the same order in both is kept, and the gaps between
them are aligned in the same way, where words may be unique that are not so in
the whole.  Coverage is the share of the template's words that found a partner,
or of the text's words where it is longer.

Licenses of one family differ by a word or two, such as "Lesser" or "ShareAlike".
Where the text has such a word and the template lacks it, or the other way
round, it is another license; and a notice with a "not" in or before it is none.

Every stretch of text that holds enough of a template's words is aligned from
each word that a notice can start with, and the search goes on after a notice,
so it is found anywhere in a text of any length, and as often as it occurs.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from math import ceil
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from flarewatch.llm.decontamination import character_spans, words_of, NORMAL

_GNU = """This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} General Public
    License as published by the Free Software Foundation; either version {2} of the License, or (at your option) any later version.
    This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} General Public License for more details."""
_SHORT_GNU = "This work is licensed under the GNU {} General Public License, version {}."
_CC = "This work is licensed under a Creative Commons {} 4.0 International License."

# Wording of common license notices, by SPDX identifier; whole texts and file headers have a suffix.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0.",
    "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0.",
    "CC-BY-NC-ND-4.0": "Licensed under CC BY-NC-ND 4.0.",
    "GPL-3.0": _SHORT_GNU.format("", "3"),
    "GPL-2.0": _SHORT_GNU.format("", "2"),
    "AGPL-3.0": _SHORT_GNU.format("Affero", "3"),
    "LGPL-3.0": _SHORT_GNU.format("Lesser", "3"),
    "LGPL-2.1": _SHORT_GNU.format("Lesser", "2.1"),
    "LGPL-2.0": _SHORT_GNU.format("Library", "2"),
    "MIT": "Released under the MIT License.",
    "Apache-2.0-header": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    "GPL-2.0-header": _GNU.format("program", "", "2"),
    "GPL-3.0-header": _GNU.format("program", "", "3"),
    "AGPL-3.0-header": _GNU.format("program", "Affero", "3"),
    "LGPL-2.0-header": _GNU.format("library", "Library", "2"),
    "LGPL-2.1-header": _GNU.format("library", "Lesser", "2.1"),
    "LGPL-3.0-header": _GNU.format("library", "Lesser", "3"),
    "MPL-2.0-header": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "CC-BY-4.0-header": _CC.format("Attribution"),
    "CC-BY-SA-4.0-header": _CC.format("Attribution-ShareAlike"),
    "CC-BY-NC-4.0-header": _CC.format("Attribution-NonCommercial"),
    "CC-BY-ND-4.0-header": _CC.format("Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0-header": _CC.format("Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0-header": _CC.format("Attribution-NonCommercial-NoDerivatives"),
} | {f"{path.stem}-text": path.read_text() for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}

# Words that tell licenses of one family apart, and words that turn a notice into its opposite.
RELATIVES = frozenset(b"affero lesser nc nd sa noncommercial noderivatives sharealike".split())
NEGATIONS = frozenset(b"not never isn wasn aren".split())
_NEGATED = re.compile(r"(?:\b(?:not|never|no\s+longer)|n['\u2019]t)\s+(?:\w+\s+)?$", re.I)
_NEAR = 4  # words that two wordings may differ by at one place and still be the same sentence

_ID = r"\(*[\w-]+(?:\.[\w-]+)*\+?\)*"
_SPDX = re.compile(rf"SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)", re.I)


def tagged_licenses(text: str) -> list[tuple[str, float, int, int]]:
    """``(license, 1.0, start, end)`` of each license that an SPDX line names; exceptions after WITH are none."""
    return [(name.strip("()"), 1.0, *line.span()) for line in _SPDX.finditer(text)
            for name in re.split(r"\s+(?:AND|OR)\s+", re.sub(r"(?i)\s+WITH\s+[^\s()]+", "", line[1]), flags=re.I)]


def longest_increasing(values: Sequence[int]) -> list[int]:
    """Positions of a longest strictly increasing subsequence."""
    tails: list[int] = []
    ends: list[int] = []
    before = [-1] * len(values)
    for i, value in enumerate(values):
        at = bisect_left(tails, value)
        tails[at:at + 1] = [value]
        ends[at:at + 1] = [i]
        before[i] = ends[at - 1] if at else -1
    found, i = [], ends[-1] if ends else -1
    while i >= 0:
        found.append(i)
        i = before[i]
    return found[::-1]


def align(text: Sequence[bytes], template: Sequence[bytes]) -> list[tuple[int, int]]:
    """Matching word positions ``(text, template)``, increasing in both."""
    pairs: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        once = {word for word, n in Counter(text[a:b]).items() if n == 1}
        once &= {word for word, n in Counter(template[c:d]).items() if n == 1}
        place = {word: i for i, word in enumerate(text[a:b], a) if word in once}
        anchors = [(place[word], j) for j, word in enumerate(template[c:d], c) if word in once]
        anchors = [anchors[i] for i in longest_increasing([i for i, _ in anchors])]
        if anchors:
            pairs += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(pairs)


def dense_starts(words: Sequence[bytes], template: Sequence[bytes], reach: int, least: int) -> Iterator[int]:
    """Starts of all stretches of ``reach`` words that share ``least`` words with the template, in any order."""
    missing, held = Counter(template), 0
    for end in range(len(words) + reach - 1):
        if end < len(words) and words[end] in missing:
            held += missing[words[end]] > 0
            missing[words[end]] -= 1
        start = end - reach + 1
        if start >= 0:
            if held >= least:
                yield start
            if words[start] in missing:
                missing[words[start]] += 1
                held -= missing[words[start]] > 0


def contradiction(words: Sequence[bytes], template: Sequence[bytes], pairs: Sequence[tuple[int, int]]) -> int | None:
    """The first word behind a place where the text names a relative of the template's license or denies it, if any."""
    for (i, j), (k, m) in zip(pairs, pairs[1:]):
        if (k - i > 1 or m - j > 1) and k - i <= _NEAR + 1 and m - j <= _NEAR + 1:
            here, there = set(words[i + 1:k]), set(template[j + 1:m])
            # "GNU Library General" is another license than "GNU General"; "this library" instead of "this program" is not.
            if (here ^ there) & RELATIVES or (here ^ there) == {b"library"} or (here - there) & NEGATIONS:
                return k
    return None


def find_notices(words: Sequence[bytes], notices: Mapping[str, Sequence[bytes]], coverage: float) -> list[tuple]:
    """``(notice, coverage, first word, one past the last word)`` of each place that reaches ``coverage``.

    Wordings of different licenses are much alike: of those that overlap, the one with most words found is reported,
    and among equals the one that is covered best.
    """
    found, known = [], set(words)

    def aligned(start: int) -> list[tuple[int, int]]:
        pairs: list[tuple[int, int]] = []
        while True:  # once more from the first word that matched, since the stretch may have ended too early
            now = [(start + i, j) for i, j in align(words[start:start + reach], template)]
            if len(now) <= len(pairs):
                return pairs
            pairs, start = now, now[0][0]

    for name, template in notices.items():
        least = max(1, ceil(coverage * len(template) - 1e-9))
        if len(words) < least or sum(word in known for word in template) < least:
            continue
        reach, after = len(template) + len(template) // 4 + 2, 0
        first_words = set(template[:len(template) - least + 1])
        for start in dense_starts(words, template, reach, least):
            if start < after or words[start] not in first_words:
                continue
            pairs = aligned(start)
            if len(pairs) < least:
                continue
            if len(pairs) < len(template):  # a better copy may start inside
                heads = [i for i in range(pairs[0][0] + 1, pairs[-1][0]) if words[i:i + 2] == template[:2]]
                pairs = max([pairs, *map(aligned, heads)], key=len)
            denied = contradiction(words, template, pairs)
            if denied is not None:
                after = denied
                continue
            after = pairs[-1][0] + 1
            share = len(pairs) / max(len(template), after - pairs[0][0])
            if share >= coverage - 1e-9:
                found.append((name, share, pairs[0][0], after, len(pairs)))
    best: list[tuple] = []
    for place in sorted(found, key=lambda x: (-x[4], -x[1], x[2], x[0])):
        if all(place[3] <= other[2] or place[2] >= other[3] for other in best):
            best.append(place)
    return sorted((place[:4] for place in best), key=lambda x: (x[2], x[0]))


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES, coverage: float = 0.85) -> DataFrame:
    """One row for each notice found: ``doc_id, license, coverage, start, end`` (character offsets).

    ``notices`` maps names to wordings; case and punctuation do not matter.
    Licenses named by SPDX lines are reported too.
    Null and empty texts hold no notice; repeated rows report theirs each.
    """
    templates = {name: words_of(text) for name, text in notices.items() if words_of(text)}
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("license", T.StringType()),
        T.StructField("coverage", T.DoubleType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])

    def scan(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = text.as_py()
                rows += [(doc_id.as_py(), *place) for place in tagged_licenses(text or "")]
                found = find_notices(words_of(text), templates, coverage)
                if found:
                    normal = text.encode("utf-8", "surrogatepass").translate(NORMAL)
                    spans = character_spans(normal, [place[2:] for place in found])
                    rows += [(doc_id.as_py(), name, share, *span) for (name, share, _, _), span in zip(found, spans)
                             if not _NEGATED.search(text[max(0, span[0] - 60):span[0]])]
            columns = zip(*rows) if rows else [[]] * len(arrow)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return docs.select("doc_id", "text").mapInArrow(scan, schema)
