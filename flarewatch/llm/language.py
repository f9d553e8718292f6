"""Language of texts: averaged embeddings of hashed subwords under a linear softmax.

The model is trained here, by stochastic gradient descent in numpy, on short
pieces of a bounded sample of labelled texts.  Scores are calibrated on texts
of the sample that it never learned from; so is the score below which an answer
is not to be relied on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flarewatch.sources.tables import new_run_dir

SUBWORD_BYTES = (2, 3, 4, 5)
UNKNOWN = "und"
_SPACE = 32
_BLOCK = 1 << 19  # bytes of text whose subwords are held at once
_PIECES_OF_TEXT = 8  # that training takes of one text at most, chosen by hash


def spelled(text: Column) -> Column:
    """The words of a text in lower case, without anything but letters, between single spaces."""
    words = F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[^\p{L}\p{M}]+", " ")
    return F.concat(F.lit(" "), F.trim(F.lower(words)), F.lit(" "))


def has_letters(text: Column) -> Column:
    return F.coalesce(text.cast("string").rlike(r"\p{L}"), F.lit(False))


def subwords(data: np.ndarray, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length: where in ``data`` a subword of one word starts, and its bucket.

    ``data`` holds UTF-8 bytes as ``spelled`` gives them.  The spaces around a
    word count as part of it, so beginnings and endings are told apart.  ``buckets`` is a power of two.
    """
    code, letter = data.astype(np.uint64), data != _SPACE
    whole = letter[:-1] | letter[1:]
    for size in range(2, SUBWORD_BYTES[-1] + 1):
        code = code[:-1] * np.uint64(257) + data[size - 1:]
        if size > 2:
            whole = whole[:-1] & letter[size - 2:-1]
        starts = np.flatnonzero(whole)
        mixed = (code[starts] + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)
        yield starts, (mixed >> np.uint64(64 - buckets.bit_length() + 1)).astype(np.int64)


@dataclass
class LanguageModel:
    """Weight of each subword bucket for each language, and how scores are read."""

    languages: list[str]
    weights: np.ndarray  # buckets x languages
    bias: np.ndarray
    sharpness: float = 1.0
    reliable_from: float = 0.5

    def logits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean weight of the subwords of each text, plus the bias.

        Text ``i`` lies at ``data[offsets[i]:offsets[i + 1]]``; however long it is,
        only the subwords of one block are held at a time.
        """
        sums = np.zeros((len(offsets) - 1, len(self.languages)))
        counts = np.zeros(len(offsets) - 1)
        for begin in range(int(offsets[0]), int(offsets[-1]), _BLOCK):
            block = data[begin:begin + _BLOCK + SUBWORD_BYTES[-1] - 1]
            for starts, bucket in subwords(block, len(self.weights)):
                kept = np.searchsorted(starts, _BLOCK)  # later ones belong to the next block
                starts, bucket = starts[:kept] + begin, bucket[:kept]
                first = int(np.searchsorted(offsets, begin, "right")) - 1
                last = int(np.searchsorted(offsets, begin + len(block), "left"))
                edges = np.searchsorted(starts, offsets[first:last + 1])
                texts = first + np.flatnonzero(np.diff(edges))
                if len(texts):
                    at = edges[texts - first]
                    sums[texts] += np.add.reduceat(self.weights[bucket[at[0]:edges[-1]]], at - at[0], axis=0)
                    counts[texts] += np.diff(edges)[texts - first]
        return sums / np.maximum(counts, 1)[:, None] + self.bias


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(pieces: list[str], labels: np.ndarray, languages: list[str], buckets: int = 1 << 16, size: int = 16,
          steps: int = 1_500, rate: float = 2.0, batch: int = 32, seed: int = 42) -> LanguageModel:
    """Fit embeddings and softmax by gradient descent on small batches, with a falling learning rate."""
    random = np.random.default_rng(seed)
    ids = []
    for piece in pieces:
        found = [bucket for _, bucket in subwords(np.frombuffer(piece.encode(), np.uint8), buckets)]
        ids.append(np.concatenate(found))
    known = np.array([len(i) > 0 for i in ids])
    embeddings = random.uniform(-1 / size, 1 / size, (buckets, size)).astype(np.float32)
    softmax, bias = np.zeros((size, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    order = np.zeros(0, np.int64)
    for step in range(steps):
        if len(order) < batch:
            order = np.concatenate([order, random.permutation(np.flatnonzero(known))])
        chosen, order = order[:batch], order[batch:]
        flat, lengths = np.concatenate([ids[i] for i in chosen]), np.array([len(ids[i]) for i in chosen])
        means = np.add.reduceat(embeddings[flat], np.cumsum(lengths) - lengths, axis=0) / lengths[:, None]
        error = _softmax(means @ softmax + bias)
        error[np.arange(len(chosen)), labels[chosen]] -= 1
        pace = rate * (1 - step / steps)
        back = (error @ softmax.T) * (pace / lengths)[:, None]
        softmax -= (pace / len(chosen) * (means.T @ error)).astype(np.float32)
        bias -= (pace / len(chosen) * error.sum(axis=0)).astype(np.float32)
        seen, place = np.unique(flat, return_inverse=True)
        owner = np.repeat(np.arange(len(chosen)), lengths)
        embeddings[seen] -= np.stack([np.bincount(place, column[owner], len(seen)) for column in back.T], axis=1)
    return LanguageModel(languages, embeddings @ softmax, bias.astype(float))


def calibrate(model: LanguageModel, logits: np.ndarray, labels: np.ndarray, wrong: float = 0.01) -> None:
    """Set how sharp the softmax is, and the lowest score from which at most a share ``wrong`` of answers is wrong.

    Where all answers together are good enough, those below one half are rejected.
    """
    if not len(logits):
        return
    rows, doubt = np.arange(len(logits)), 1 / (len(logits) + 1)  # one more text, of which nothing is known

    def loss(sharpness):
        chances = np.log(np.maximum(_softmax(sharpness * logits), 1e-300))
        return -((1 - doubt) * chances[rows, labels] + doubt * chances.mean(axis=1)).mean()

    model.sharpness = float(min(np.geomspace(0.05, 20, 60), key=loss))
    chances = _softmax(model.sharpness * logits)
    score, failed = chances.max(axis=1), chances.argmax(axis=1) != labels
    order = np.argsort(-score, kind="stable")
    fine = np.flatnonzero(np.cumsum(failed[order]) <= wrong * (rows + 1))
    if len(fine) < len(rows):
        model.reliable_from = float(score[order][fine[-1]]) if len(fine) else 1.0


def _scores(texts: DataFrame, model: LanguageModel, carried: list[str]) -> DataFrame:
    """``carried`` columns and ``logits`` of every row; ``spelled`` holds its words."""
    schema = T.StructType([*(texts.schema[c] for c in carried), T.StructField("logits", T.ArrayType(T.DoubleType()))])
    shared = texts.sparkSession.sparkContext.broadcast(model)  # buckets x languages: no larger for more texts

    def score(batches):
        import pyarrow as pa

        for batch in batches:
            words = batch["spelled"].cast(pa.large_binary())
            _, offsets, data = words.buffers()
            offsets = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
            found = shared.value.logits(np.frombuffer(data or b"", np.uint8), offsets) if len(words) else np.zeros((0, 1))
            lists = pa.array(list(found), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in carried), lists], names=[*carried, "logits"])

    return texts.select(*carried, "spelled").mapInArrow(score, schema)


def fit_languages(labelled: DataFrame, texts_per_language: int = 2_000, texts: int = 20_000, pieces: int = 10_000,
                  words: int = 24) -> LanguageModel | None:
    """A model of the languages in ``lang`` of ``labelled`` (``doc_id``, ``text``, ``lang``).

    The sample is bounded: up to ``texts_per_language`` texts of each language,
    ``texts`` in all, chosen by hash.  Of these, cut into pieces of ``words`` words,
    up to ``pieces`` are learned; a fifth of the texts is kept for calibration.  Rows without ``lang`` or
    letters teach nothing; where none is left, there is no model.
    """
    known = labelled.filter(F.col("lang").isNotNull()).select("doc_id", "lang", F.xxhash64("doc_id").alias("order"))
    # Of a language with very many texts, about twice the wanted number is ranked.
    share = F.least(F.lit(1.0), 2 * texts_per_language / F.col("count"))
    likely = known.join(known.groupBy("lang").count(), "lang").filter(F.pmod("order", F.lit(1 << 30)) <= share * (1 << 30))
    ranked = likely.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("order", "doc_id")))
    chosen = ranked.filter(F.col("rank") <= texts_per_language).orderBy("rank", "lang").limit(texts)
    folder = new_run_dir(labelled.sparkSession, "languages")
    labelled.join(F.broadcast(chosen.select("doc_id", "lang").distinct()), ["doc_id", "lang"]).filter(has_letters(F.col("text"))).select(
        "lang", spelled(F.col("text")).alias("spelled"), (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0).alias("kept")
    ).write.parquet(folder)
    sample = labelled.sparkSession.read.parquet(folder)
    cut = F.transform(F.regexp_extract_all("spelled", F.lit(rf"(?:\S+ ){{1,{words}}}"), F.lit(0)),
                      lambda piece: F.struct(F.xxhash64(piece).alias("order"), F.concat(F.lit(" "), piece).alias("piece")))
    some = sample.filter(~F.col("kept")).select("lang", F.inline(F.slice(F.sort_array(cut), 1, _PIECES_OF_TEXT)))
    learned = some.orderBy("order", "piece", "lang").limit(pieces).toPandas()
    if not len(learned):
        return None
    languages = sorted(learned["lang"].unique())
    number = {language: i for i, language in enumerate(languages)}
    model = train(learned["piece"].tolist(), learned["lang"].map(number).to_numpy(), languages)
    held = _scores(sample.filter(F.col("kept") & F.col("lang").isin(languages)), model, ["lang"]).toPandas()  # a fifth of ``texts``
    calibrate(model, np.array(held["logits"].tolist()), held["lang"].map(number).to_numpy(int))
    return model


def detect_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``reliable`` to every row of ``docs``, judged by its whole ``text`` alone.

    A null text and one without letters are ``und`` with score 0.  ``score`` is
    the calibrated chance that the answer is right; an answer that is not
    ``reliable`` is better rejected.  Columns of ``docs`` named like an added
    one are replaced.  Without a model every text is ``und``.
    """
    added = ["lang_pred", "score", "reliable"]
    columns = [c for c in docs.columns if c not in added]
    if model is None:
        return docs.select(*columns, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("reliable"))
    texts = docs.select(F.struct(*columns).alias("row"), has_letters(F.col("text")).alias("letters"), spelled(F.col("text")).alias("spelled"))
    found = _scores(texts, model, ["row", "letters"])
    best = F.array_max("logits")
    total = F.aggregate("logits", F.lit(0.0), lambda s, x: s + F.exp(F.lit(model.sharpness) * (x - best)))
    names = F.array(*map(F.lit, model.languages))
    score = F.when(F.col("letters"), 1 / total).otherwise(0.0)
    return found.select("row.*", F.when(F.col("letters"), F.get(names, F.array_position("logits", best) - 1)).otherwise(UNKNOWN).alias("lang_pred"),
                        score.alias("score"), (F.col("letters") & (score >= model.reliable_from)).alias("reliable"))
