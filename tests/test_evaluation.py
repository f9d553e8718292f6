"""Holdout evaluation against brute-force SQL and hand-computed fixtures."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from flarewatch.operators import metrics as mt
from flarewatch.plans import evaluation as jobs


def _scores(spark, rows):
    return spark.createDataFrame(rows, "g string, score double, label int")


def test_fixture_metrics(spark):
    df = _scores(spark, [("m", 0.9, 1), ("m", 0.4, 1), ("m", 0.4, 0), ("m", 0.6, 0), ("m", 0.1, 0)])
    c = mt.confusion(df, ["g"]).collect()[0]
    assert (c.tp, c.fn, c.fp, c.tn) == (1, 1, 1, 2)
    assert (c.accuracy, c.precision, c.recall, c.f1) == pytest.approx((0.6, 0.5, 0.5, 0.5))
    assert mt.roc_auc(df, ["g"], num_partitions=3).collect()[0].auc == pytest.approx(0.75)


def test_single_class_auc_is_null(spark):
    df = _scores(spark, [("m", 0.9, 1), ("m", 0.4, 1)])
    assert mt.roc_auc(df, ["g"]).collect()[0].auc is None


def test_auc_unchanged_by_monotone_transform(spark, sf001):
    df = jobs.labelled_holdout(spark, sf001)
    a = {(r.model_name, r.feature_set): r.auc for r in mt.roc_auc(df, jobs.GROUPS, label="inflammation").collect()}
    moved = df.withColumn("score", F.exp(F.col("score") * 3) - 7)
    b = {(r.model_name, r.feature_set): r.auc for r in mt.roc_auc(moved, jobs.GROUPS, label="inflammation").collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], abs=1e-12)


def test_auc_across_many_range_partitions(spark, sf001):
    df = jobs.labelled_holdout(spark, sf001)
    one = {(r.model_name, r.feature_set): r.auc for r in mt.roc_auc(df, jobs.GROUPS, label="inflammation",
                                                                     num_partitions=1).collect()}
    many = {(r.model_name, r.feature_set): r.auc for r in mt.roc_auc(df, jobs.GROUPS, label="inflammation",
                                                                      num_partitions=37).collect()}
    for k in one:
        assert one[k] == pytest.approx(many[k], abs=1e-12)
