"""Near-duplicate operators against a comparison of all pairs."""

import random

import numpy as np
import pytest

from corpus_pipeline import keep_one_of_each_group
from flarewatch.llm.decontamination import words_of
from flarewatch.llm.embedding_dedup import near_duplicate_vectors
from flarewatch.llm.linkage import components, spanning_links
from flarewatch.llm.ngram_join import near_duplicates


def grouped(ids, linked):
    """``(id, number of links, smallest id reached)`` for rows whose links are given as a function."""
    links = [[j for j in range(len(ids)) if i != j and linked(i, j)] for i in range(len(ids))]
    found = []
    for i, own in enumerate(ids):
        seen, front = {i}, [i]
        while front:
            for j in links[front.pop()]:
                if j not in seen:
                    seen.add(j)
                    front.append(j)
        found.append((own, len(links[i]), min((ids[j] for j in seen if ids[j] is not None), default=None)))
    return sorted(found, key=repr)


def made_up_texts():
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(20):
        base = [draw.choice(vocabulary) for _ in range(draw.choice([3, 8, 60, 200]))]
        for _ in range(draw.choice([1, 2, 5, 9])):
            text = list(base)
            for _ in range(draw.randint(0, 3)):
                text[draw.randrange(len(text))] = draw.choice(vocabulary)
            texts.append(" ".join(text))
    return [*enumerate([*texts, texts[0].upper(), None, "", "!!"]), (None, texts[0]), (3, texts[3])]


@pytest.mark.parametrize("part_rows", [1500, 3])
def test_texts_match_all_pairs(spark, part_rows):
    rows = made_up_texts()
    shingles = []
    for doc_id, text in rows:
        words = words_of(text) if doc_id is not None else []
        size = min(5, len(words))
        shingles.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set())

    def linked(i, j):
        both = len(shingles[i] & shingles[j])
        return both > 0 and 10 * both >= 8 * len(shingles[i] | shingles[j])

    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS node")
    found = near_duplicates(docs, part_rows=part_rows).collect()
    assert sorted(((r.doc_id, r.n_links, r.class_id) for r in found), key=repr) == grouped([r[0] for r in rows], linked)
    assert all(r.kept == (r.doc_id == r.class_id) for r in found)


def test_no_texts(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("settings", [{}, {"leaf_rows": 40, "part_rows": 25}])
def test_vectors_match_all_pairs(spark, settings):
    draw = np.random.default_rng(5)
    rows = []
    for _ in range(60):
        base = draw.standard_normal(16)
        for _ in range(draw.integers(1, 6)):
            rows.append((len(rows), (base + draw.standard_normal(16) * 0.25).tolist(), int(draw.integers(0, 2))))
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [], [1e300] * 16, [1e300] * 16, [1.0] * 3]
    rows += [(1000 + i, vector, 1) for i, vector in enumerate(odd)]
    rows += [(2000, rows[0][1], None), (2001, rows[0][1], rows[0][2])]

    def unit(vector, label):
        if not vector or label is None or any(x is None or not np.isfinite(x) for x in vector) or not any(vector):
            return None
        scaled = np.array(vector) / np.abs(vector).max()
        return scaled / np.linalg.norm(scaled)

    units = [unit(vector, label) for _, vector, label in rows]

    def linked(i, j):
        a, b = units[i], units[j]
        return a is not None and b is not None and rows[i][2] == rows[j][2] and len(a) == len(b) and a @ b >= 0.93

    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = near_duplicate_vectors(frame, **settings).collect()
    assert sorted(((r.vec_id, r.n_links, r.component_id) for r in found), key=repr) == grouped([r[0] for r in rows], linked)


def test_rows_without_links_take_no_pass_each():
    close = np.eye(1000, dtype=bool)
    for a, b in [(3, 700), (700, 900), (255, 256), (998, 999), *((400, i) for i in range(401, 500))]:
        close[a, b] = close[b, a] = True
    passes = []

    def linked(rows, others):
        passes.append(len(rows))
        found = close[np.ix_(rows, others)]
        return np.where(found.any(axis=0), found.argmax(axis=0), -1)

    def alone(rows, others):
        return close[np.ix_(rows, others)].sum(axis=1) <= 1

    for count in (0, 1, 2, 1000):
        every = spanning_links(count, linked)
        passes.clear()
        found = spanning_links(count, linked, alone)
        assert [x.tolist() for x in found] == [x.tolist() for x in every]
        assert len(passes) < 15


def test_components_of_a_long_chain(spark):
    chain = list(range(40))
    random.Random(1).shuffle(chain)
    links = [*zip(chain, chain[1:]), (100, 101), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(40)}, 100: 100, 101: 100}


def test_one_row_of_each_group_is_kept(spark):
    copied, clean = "one two three four five six seven eight", "a text that no other document holds at all"
    rows = [(1, copied), (2, copied), (2, clean), (3, "nine ten"), (3, "nine ten"), (4, "nine ten"), (5, None), (None, copied)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(row) for row in keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, copied), (2, clean), (3, "nine ten"), (5, None), (None, copied)], key=str)


def test_texts_are_read_once_to_keep_one_of_each_group(spark, tmp_path, capsys):
    texts = [(1, "one two three four five six"), (1, "one two three four five six"), (2, "one two three four five six"), (None, "alone"), (3, None)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents")
    kept = keep_one_of_each_group(spark, spark.read.parquet(f"{tmp_path}/documents"), "")
    kept.explain()
    assert capsys.readouterr().out.count("text:string") == 1  # scans name their columns so
    assert {tuple(row) for row in kept.collect()} == {texts[0], *texts[3:]} and kept.count() == 3
