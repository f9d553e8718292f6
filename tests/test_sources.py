"""Round trips of the document, CSV and model-comparison sources; helpers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flarewatch.functions.columns import clip, preview
from flarewatch.plans import evaluation
from flarewatch.sources.csv import comparison_csv_rows, read_comparison_csv, write_csv


def _fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_comparison_csv_round_trip(spark, sf001):
    comp = evaluation.model_comparison(spark, sf001)
    rows = comparison_csv_rows(comp, {"combined": 11, "separate": 12})
    path = write_csv(rows, os.path.join(_fresh(), "cmp"))
    back = read_comparison_csv(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
    assert isinstance(back.schema, StructType) and back.columns[0] == "Model"


def test_clip_and_preview(spark):
    df = spark.createDataFrame([(5, -3.0), (1, 7.0), (3, None), (2, 2.5)], "k int, x double")
    got = {r.k: r.c for r in df.select("k", clip(F.col("x"), 0.0, 5.0).alias("c")).collect()}
    assert got == {5: 0.0, 1: 5.0, 3: None, 2: 2.5}
    assert [r.k for r in preview(df, ["k"], 2).collect()] == [1, 2]
