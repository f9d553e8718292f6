"""Cross-validated settings, with few trees to keep the fits short."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from flarewatch.operators.training_data import stratified_folds


def test_folds_share_out_each_label(spark):
    rows = spark.range(103).withColumn("label", (F.col("id") % 3 == 0).cast("int"))
    found = stratified_folds(rows, "label", "id").collect()
    assert sorted(r.id for r in found) == list(range(103))
    for label in (0, 1):
        sizes = Counter(r.fold for r in found if r.label == label)
        assert set(sizes) == {1, 2, 3, 4, 5} and max(sizes.values()) - min(sizes.values()) <= 1
