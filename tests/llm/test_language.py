"""Language identification: held-out accuracy, and odd texts."""

import numpy as np
from pyspark.sql import functions as F

from flarewatch.llm.language import LanguageModel, calibrate, detect_languages, fit_languages, subwords
from flarewatch.llm.queries import document_languages
from flarewatch.sources.tables import read_table


def plain_subwords(text: bytes) -> int:
    """Number of byte sequences of two to five bytes that hold a letter and no space but at their ends."""
    return sum(b" " not in text[i + 1:i + n - 1] and text[i:i + n].strip() != b""
               for n in range(2, 6) for i in range(len(text) - n + 1))


def test_subwords_stay_inside_words():
    for text in (b" a ", b" ab cde  fghijk ", " été là ".encode(), b"  "):
        data = np.frombuffer(text, np.uint8)
        assert sum(len(starts) for starts, _ in subwords(data, 64)) == plain_subwords(text)


def test_scores_do_not_depend_on_blocks(monkeypatch):
    random = np.random.default_rng(0)
    model = LanguageModel(["a", "b"], random.normal(size=(64, 2)), np.zeros(2))
    texts = [bytes(random.choice(list(b"abc  "), size)) for size in (0, 1, 40, 0, 2500, 500)]
    data = np.frombuffer(b"".join(b" " + text + b" " for text in texts), np.uint8)
    offsets = np.cumsum([0, *(len(text) + 2 for text in texts)])
    whole = model.logits(data, offsets)
    monkeypatch.setattr("flarewatch.llm.language._BLOCK", 7)
    assert np.allclose(model.logits(data, offsets), whole)


def test_calibration_rejects_what_is_often_wrong():
    model = LanguageModel(["a", "b"], np.zeros((2, 2)), np.zeros(2))
    sure, unsure = np.tile([4.0, 0.0], (500, 1)), np.tile([0.2, 0.0], (500, 1))
    labels = np.r_[np.zeros(500, int), np.arange(500) % 2]
    calibrate(model, np.r_[sure, unsure], labels)
    assert 0.55 < model.reliable_from <= 1


def test_held_out_accuracy(spark, sf001):
    found = document_languages(spark, sf001)
    docs = read_table(spark, sf001, "documents")
    assert found.count() == docs.count()
    known = found.filter("held_out").join(docs.filter("lang IS NOT NULL"), "doc_id")
    assert known.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_odd_texts(spark):
    made_up = [(i, "hello the thing was there", "x") for i in range(40)] + [(i, "bonjour école était là", "y") for i in range(40, 80)]
    docs = spark.createDataFrame([*made_up, (90, "the thing", None), (None, None, "x"), (91, "", "y"), (92, "12 ?! ́", "x"), (93, "école " * 200_000, None),
                                  (94, "école", None), (94, "école", None)], "doc_id long, text string, lang string").selectExpr("*", "1 AS score", "2 AS spelled")
    found = detect_languages(docs, fit_languages(docs))
    assert found.columns == ["doc_id", "text", "lang", "spelled", "lang_pred", "score", "reliable"]
    rows = [(r.doc_id, r.lang_pred) for r in found.filter("doc_id >= 90 OR doc_id IS NULL").collect()]
    assert sorted(rows, key=str) == [(90, "x"), (91, "und"), (92, "und"), (93, "y"), (94, "y"), (94, "y"), (None, "und")]
    assert found.filter("score < 0 OR score > 1 OR (lang_pred = 'und') != (score = 0)").count() == 0
    assert detect_languages(docs.limit(0), fit_languages(docs)).count() == 0
    assert {r.lang_pred for r in detect_languages(docs, fit_languages(docs.limit(0))).collect()} == {"und"}
