"""Isotonic calibration against its definition, on small made-up scores and on the stored holdout."""

from __future__ import annotations

import random
from fractions import Fraction

from flarewatch.operators.calibration import calibrated_probability, calibration
from flarewatch.plans import evaluation


def brute_force(points: dict[float, list[int]]) -> dict[float, Fraction]:
    """The largest of the smallest means of label runs around each score."""
    scores = sorted(points)

    def mean(a, b):
        labels = [x for s in scores[a:b + 1] for x in points[s]]
        return Fraction(sum(labels), len(labels))

    n = len(scores)
    return {s: max(min(mean(a, b) for b in range(i, n)) for a in range(i + 1)) for i, s in enumerate(scores)}


def test_calibration_equals_its_definition(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["a", "b", None]), draw.randint(0, 25) / 8 - 1, draw.randint(0, 1)) for _ in range(200)]
    rows += [("one", 0.5, 1), ("a", None, 1), ("a", 0.5, None), ("a", float("nan"), 1)]
    frame = spark.createDataFrame(rows, "model string, score double, label int")
    found = calibration(frame.repartition(7), ["model"]).cache()
    by_model = {}
    for model, score, label in rows:
        if score is not None and score == score and label is not None:
            by_model.setdefault(model, {}).setdefault(score, []).append(label)
    got = {}
    for r in found.collect():
        for score in by_model[r.model]:
            if r.score_min <= score <= r.score_max:
                assert (r.model, score) not in got
                got[r.model, score] = Fraction(r.flares, r.rows)
    assert got == {(m, s): v for m, points in by_model.items() for s, v in brute_force(points).items()}

    # Applied to the scores that it was fitted on, the table gives back the same values; others take their neighbour's.
    applied = calibrated_probability(frame.filter("model = 'a'"), found, ["model"])
    for r in applied.collect():
        known = r.score is not None and r.score == r.score
        assert r.calibrated == (float(got["a", r.score]) if known else None)
    ends = spark.createDataFrame([("a", -9.0), ("a", 9.0), ("none", 0.0)], "model string, score double")
    values = {r.score: r.calibrated for r in calibrated_probability(ends, found, ["model"]).collect()}
    low, high = (float(pick(v for (m, _), v in got.items() if m == "a")) for pick in (min, max))
    assert values == {-9.0: low, 9.0: high, 0.0: None}


def test_empty_scores(spark):
    empty = spark.createDataFrame([], "model string, score double, label int")
    assert calibration(empty, ["model"]).count() == 0


def test_holdout_calibration_rises_and_keeps_all_rows(spark, sf001):
    found = evaluation.score_calibration(spark, sf001).orderBy("model_name", "feature_set", "score_min").collect()
    assert sum(r.rows for r in found) == evaluation.labelled_holdout(spark, sf001).count()
    for a, b in zip(found, found[1:]):
        if (a.model_name, a.feature_set) == (b.model_name, b.feature_set):
            assert a.calibrated < b.calibrated and a.score_max < b.score_min
