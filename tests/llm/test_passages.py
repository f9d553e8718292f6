"""Operators on passages, against direct searches over small texts."""

import random

import pytest

from flarewatch.llm.decontamination import find_benchmark_text, without_benchmark_text, words_of
from flarewatch.llm.license_scan import NOTICES, align, find_notices, scan_licenses, tagged_licenses
from flarewatch.llm.suffix_dedup import front_code, front_decode, merge_runs, places_by_value, remove_repeated_passages


def made_up_documents():
    draw = random.Random(1)
    passages = ["".join(draw.choice("abcé ") for _ in range(700)) for _ in range(6)]
    passages += [p[:at] + "x" + p[at + 1:] for p in passages for at in (150, 400)]  # copies with one changed letter
    docs = []
    for i in range(60):
        text = ""
        for _ in range(draw.randint(0, 4)):
            at = draw.randint(0, 250)
            text += draw.choice(passages)[at:at + draw.randint(10, 500)] + draw.choice(["", "x", "a" * 120])
        docs.append((draw.choice([i, i, 5]), text))
    return [*docs, (None, passages[0]), (100, None), (101, ""), (102, "ab" * 200), (103, "ab" * 100)]


@pytest.mark.parametrize("length, block_bytes", [(50, 8_000_000), (50, 1000), (25, 1000), (136, 1000), (250, 1000)])
def test_repeated_passages(spark, length, block_bytes):
    docs, first = made_up_documents(), {}
    for doc_id, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - length + 1 if doc_id is not None else 0):
            first[data[i:i + length]] = min(doc_id, first.get(data[i:i + length], doc_id))
    expected = []
    for doc_id, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1 if doc_id is not None else 0):
            if first[data[i:i + length]] < doc_id:
                gone[i:i + length] = b"\1" * length
        runs = len([x for x in bytes(gone).split(b"\0") if x])
        expected.append((doc_id, bytes(x for x, y in zip(data, gone) if not y), len(data), sum(gone), runs))
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS block", "2 AS n_bytes")
    found = [(r.doc_id, bytes(r.kept_bytes), r.n_bytes, r.n_removed, r.n_spans)
             for r in remove_repeated_passages(frame, length, block_bytes).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_places_of_values_are_complete_and_in_order():
    import numpy as np

    values = np.array([7, 3, 7, 9, 3, 7], np.uint64)
    assert {value: places.tolist() for value, places in places_by_value(values).items()} == {3: [1, 4], 7: [0, 2, 5], 9: [3]}
    assert places_by_value(values[:0]) == {}


def test_merging_runs_knows_shared_prefixes():
    import numpy as np

    draw, runs = random.Random(2), []
    for _ in range(7):
        rows = sorted({bytes(draw.choice(b"ab") for _ in range(6)) for _ in range(draw.randint(0, 20))})
        shared, tails = front_code(np.frombuffer(b"".join(rows), np.uint8).reshape(-1, 6))
        assert front_decode(shared, tails, 6) == rows
        runs.append((shared, rows))
    merged = list(merge_runs(runs))
    strings = [runs[run][1][i] for _, run, i in merged]
    assert strings == sorted(row for _, rows in runs for row in rows)
    for before, after, (shared, _, _) in zip(strings, strings[1:], merged[1:]):
        assert before[:shared] == after[:shared] and (shared == 6 or before[shared] != after[shared])


@pytest.mark.parametrize("block_chars", [16_000_000, 40])
def test_benchmark_text(spark, block_chars):
    draw = random.Random(4)
    words = ["one", "two", "Été", "4", "X"]
    items = [(i, " ".join(draw.choice(words) for _ in range(draw.choice([0, 2, 4, 6])))) for i in range(12)] + [(3, None), (None, "two two two")]
    docs = [(i, "-".join(draw.choice(words) for _ in range(draw.randint(0, 40)))) for i in range(40)] + [(None, None), (1, "one\ttwo")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "0 AS item_id", "1 AS benchmark_text")
    found = find_benchmark_text(frame, spark.createDataFrame(items, "item_id long, text string"), 3, block_chars).collect()
    for row in found:
        own, hit, ids = words_of(row.text), set(), set()
        for item_id, text in items:
            item = words_of(text)
            size = min(3, len(item))
            for i in range(len(item) - size + 1 if item else 0):
                for j in range(len(own) - size + 1):
                    if own[j:j + size] == item[i:i + size]:
                        hit |= set(range(j, j + size))
                        ids |= {str(item_id)} - {"None"}
        runs = row.benchmark_text.hit_words
        assert {i for a, b in zip(runs[::2], runs[1::2]) for i in range(a, b)} == hit
        assert row.benchmark_text.item_ids == sorted(ids)
        assert row.benchmark_text.n_words == len(own)
        if row.text:
            rest = without_benchmark_text(row.text, row.benchmark_text.hit_spans)
            assert words_of(rest) == [word for i, word in enumerate(own) if i not in hit]
    assert len(found) == len(docs)


def test_license_notices(spark):
    texts = [
        (1, "Some text. Licensed under the Apache License, Version 2.0. More text."),
        (2, "RELEASED UNDER THE MIT LICENSE\n" * 2), (3, "The license of this work is not known."), (4, None), (5, ""),
        (6, "the " * 3000 + "This work is licensed under the GNU General Public License version 3" + " the" * 3000),
    ]
    frame = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "'x' AS license")
    found = sorted((r.doc_id, r.license, texts[r.doc_id - 1][1][r.start:r.end]) for r in scan_licenses(frame).collect())
    assert found == [
        (1, "Apache-2.0", "Licensed under the Apache License, Version 2.0"), (2, "MIT", "RELEASED UNDER THE MIT LICENSE"),
        (2, "MIT", "RELEASED UNDER THE MIT LICENSE"),
        (6, "GPL-3.0", "This work is licensed under the GNU General Public License version 3")]


_GNU_HEADER = """{0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1}General Public
License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version.
{0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1}General Public License for more details."""


def test_relatives_and_denials_of_a_license(spark):
    expected = {  # notices made up for the test
        _GNU_HEADER.format("This program", "Affero "): ["AGPL-3.0-header"],
        _GNU_HEADER.format("This library", ""): ["GPL-3.0-header"],
        _GNU_HEADER.format("This library", "Lesser "): ["LGPL-3.0-header"],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"], "Licensed under CC BY-ND 4.0.": ["CC-BY-ND-4.0"],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"], "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
        "This tool is not released under the MIT license.": [], "It isn't released under the MIT license.": [],
        "This work is not licensed under the GNU General Public License, version 3.": [],
        "You may sell it or not. Released under the MIT license.": ["MIT"],
        "Not released under the MIT license before 2020. Now released under the MIT license.": ["MIT"],
    }
    frame = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = {i: [] for i in range(len(expected))}
    for row in scan_licenses(frame).collect():
        found[row.doc_id].append(row.license)
    assert found == dict(enumerate(expected.values()))
    assert scan_licenses(frame.limit(0)).count() == 0


def test_a_relative_of_a_whole_text_is_not_that_text():
    templates = {name: words_of(text) for name, text in NOTICES.items()}
    other = NOTICES["GPL-3.0-text"].replace("GNU GENERAL", "GNU AFFERO GENERAL").replace("GNU General", "GNU Affero General")
    assert "GPL-3.0-text" not in [x[0] for x in find_notices(words_of(other), templates, 0.85)]


def test_every_copy_of_a_notice_is_found():
    notice = b"permission is hereby granted free of charge to any person obtaining a copy of this software to deal in it".split()
    cut = [word for word in notice if word not in (b"hereby", b"charge", b"obtaining")]
    assert [x[1:] for x in find_notices([*notice, b"and", *cut], {"x": notice}, 0.85)] == [(1.0, 0, 20), (17 / 20, 21, 38)]
    line = b"released under the mit license".split()
    assert [x[2:] for x in find_notices(line * 4, {"x": line}, 0.85)] == [(0, 5), (5, 10), (10, 15), (15, 20)]


def test_whole_texts_headers_and_tags_of_licenses():
    templates = {name: words_of(text) for name, text in NOTICES.items()}
    for name, template in templates.items():
        assert [x[:2] for x in find_notices([b"x", *template, b"y"], templates, 0.85)] == [(name, 1.0)]
    half = templates["MIT-text"][:len(templates["MIT-text"]) // 2]
    assert not find_notices(half, templates, 0.85)
    tags = tagged_licenses("// SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Classpath-exception-2.0)\n# SPDX-License-Identifier: ISC.")
    assert [tag[0] for tag in tags] == ["MIT", "GPL-2.0-only", "ISC"]


def test_alignment_is_increasing_and_equal():
    draw = random.Random(6)
    for _ in range(200):
        text, template = ([draw.choice(b"abcdefgh") for _ in range(draw.randint(0, 12))] for _ in range(2))
        pairs = align(text, template)
        assert all(text[i] == template[j] for i, j in pairs)
        assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
