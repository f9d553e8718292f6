"""Packing is checked by putting every document together again from its pieces."""

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from flarewatch.llm.packing import pack_documents
from flarewatch.llm.token_rollup import TokenRollup, document_tokens
from flarewatch.llm.tokens import WORD_BPE, WordTokenizer
from flarewatch.sources.tables import new_run_dir, read_table

# Made-up texts with the cases that differ between a tokenizer and splitting at white space.
ODD_TEXTS = [None, "", " ", "a b", "x\x1cy\x85z​q", "don't STOP 123", "<|endoftext|> and <|startoftext|>", "word " * 5000,
             "Été İΣΑΣ", "a b"]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE))


def check(docs, tokenizer, capacity):
    texts = defaultdict(list)
    for row in docs.select("doc_id", "text").collect():
        texts[row.doc_id].append(row.text)
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for row in pack_documents(docs, capacity).collect():
        assert len(row.ids) == 4 * row.length
        pieces[row.doc_id][row.start] = row
        sequences[row.sequence_id].append(row)
    assert pieces.keys() == texts.keys()
    for doc_id, (text,) in texts.items():
        whole = b"".join(bytes(pieces[doc_id][start].ids) for start in sorted(pieces[doc_id]))
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(whole, "<u4").tolist() == expected
        assert {row.doc_tokens for row in pieces[doc_id].values()} == {len(expected)}
    padding = 0
    for rows in sequences.values():
        end = 0
        for row in sorted(rows, key=lambda row: row.offset):
            assert row.offset == end
            end += row.length
        assert end <= capacity
        padding += 0 if end & (end - 1) == 0 else capacity - end
    return padding, sum(row.length for rows in sequences.values() for row in rows)


def test_every_id_lies_in_one_piece_and_little_is_padded(spark, sf0001, tokenizer):
    padding, used = check(read_table(spark, sf0001, "documents"), tokenizer, 2048)
    assert padding < 0.01 * used


def test_odd_texts(spark, tokenizer):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string").selectExpr("*", "1 AS start", "2 AS ids")
    check(docs, tokenizer, 64)
    assert pack_documents(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        pack_documents(docs, 100)


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_ids_equal_those_of_the_tokenizer(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = ODD_TEXTS + ["a. b., c.. 1, é, É. x.y,", "Mr. , . ..", "\x0b\x0ca\x1d\u2003b\u00a0c.", "ends.", "e\u0301. \u0301a."]
    texts += ["".join(random.Random(i).choices("ab .,'sé\u0301É\n 1İ<|", k=60)) for i in range(300)]
    found = WordTokenizer(path, cache_words=20).encode(pa.array(texts))
    expected = Tokenizer.from_file(path)
    for text, ids in zip(texts, found, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == expected.encode(text or "", add_special_tokens=False).ids, text
    assert list(WordTokenizer(path).encode(pa.array([], pa.string()))) == []


def test_a_worker_keeps_few_words():
    tokenizer = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE))
    for start in range(0, 390_000, 130_000):  # made-up words, all different
        list(tokenizer.encode(pa.array([" ".join(f"w{i}" for i in range(start, start + 130_000))])))
        assert len(tokenizer._known) <= 260_000


def test_new_words_of_letters_are_encoded_together():
    tokenizer = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE))
    expected = tokenizer._tokenizer
    calls = []

    class Counting:
        def encode_batch_fast(self, texts, add_special_tokens):
            calls.append(len(texts))
            return expected.encode_batch_fast(texts, add_special_tokens=add_special_tokens)

    tokenizer._tokenizer = Counting()
    letters = "abcdefghijklmnopqrstuvwxyzäöüéß"  # made-up words, all different
    words = [a + b + c + mark for a, b, mark in zip(letters, letters[3:], ",. " * 10) for c in letters]
    ids, = tokenizer.encode(pa.array([" ".join(words)]))
    assert np.frombuffer(ids, "<u4").tolist() == expected.encode(" ".join(words), add_special_tokens=False).ids
    assert sum(calls) < len(words) / 100


def totals(rollup):
    return {(row.source, row.lang): (row.docs, row.tokens) for row in rollup.totals().collect()}


def test_signed_batches_keep_totals(spark):
    schema = "doc_id long, source string, lang string, text string"
    first = document_tokens(spark.createDataFrame(
        [(1, "a", "en", "one two"), (2, "a", "en", "one"), (3, None, "en", None), (None, "a", "en", "one")], schema))
    rollup = TokenRollup(spark, new_run_dir(spark, "rollup-test"))
    assert totals(rollup) == {}
    assert rollup.commit("first", first)
    assert not rollup.commit("first", first)
    assert totals(rollup) == {("a", "en"): (3, 4), (None, "en"): (1, 0)}
    revised = document_tokens(spark.createDataFrame([(1, "b", "en", "one two three"), (2, "a", "en", "one two")], schema))
    assert rollup.commit("second", revised, spark.createDataFrame([(3,), (9,), (2,)], "doc_id long"))
    assert totals(rollup) == {("a", "en"): (2, 3), ("b", "en"): (1, 3)}
    assert rollup.commit("third", deletes=spark.createDataFrame([(1,)], "doc_id long"))
    assert totals(rollup) == {("a", "en"): (2, 3)}
    rollup.fold()
    assert totals(rollup) == {("a", "en"): (2, 3)} and not rollup.commit("second", revised)
    assert rollup.commit("fourth", revised)
    assert totals(rollup) == {("a", "en"): (2, 3), ("b", "en"): (1, 3)}
