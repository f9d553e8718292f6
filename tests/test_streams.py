"""Streams end equal to their batch jobs and resume after a stop without
loss or duplicates."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from flarewatch.operators import log_analytics as la
from flarewatch.operators import observations as ob
from flarewatch.plans import log_storage, reference_sql, streams
from flarewatch.streaming import log_rollups, observations
from tests.frames import assert_same


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _landing(spark, table_df, order_col, parts):
    """Split a table into ``parts`` files in arrival order, in a fresh folder."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ranked = table_df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i:03d}")
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return folder, paths


def _stage(paths, upto, landing):
    """Move the first ``upto`` part files into the landing folder."""
    os.makedirs(landing, exist_ok=True)
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(landing, f"{os.path.basename(p)}-{f}")
                if not os.path.exists(target):
                    os.link(os.path.join(p, f), target)


def test_validate_stream_equals_batch(spark, sf001):
    got = streams.stream_validate_observations(spark, sf001)
    assert_same(got, sf001, reference_sql("validate_observations"))


def test_daily_rollup_stream_equals_batch(spark, odd):
    assert_same(streams.stream_daily_rollup(spark, odd), odd, reference_sql("daily_summary_counts"))


def test_trigger_stream_equals_batch(spark, odd):
    assert_same(streams.stream_trigger_frequency(spark, odd), odd, reference_sql("daily_trigger_rollup"))


def test_validate_stream_resumes_with_copies_across_batches(spark, odd):
    obs = spark.read.parquet(f"{odd}/observations.parquet")
    # every request delivered again in a later file: copies fall in different micro-batches
    doubled = obs.unionByName(obs.withColumn("received_at", F.col("received_at")))
    _, paths = _landing(spark, doubled, "received_at", 6)
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(run, "landing")
    _stage(paths, 3, landing)
    schema = obs.schema
    observations.validate_stream(spark, landing, schema, f"{run}/out", f"{run}/ck")
    _stage(paths, 6, landing)
    valid, quarantine = observations.validate_stream(spark, landing, schema, f"{run}/out", f"{run}/ck")
    assert _rows(valid) == _rows(ob.valid_rows(obs))
    assert _rows(quarantine) == _rows(ob.rejected_rows(obs))
    again, _ = observations.validate_stream(spark, landing, schema, f"{run}/out", f"{run}/ck")
    assert again.count() == valid.count()


def test_rollup_stream_resumes_without_double_counting(spark, odd):
    log = spark.read.parquet(f"{odd}/prediction_log.parquet")
    _, paths = _landing(spark, log, "id", 5)
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(run, "landing")
    _stage(paths, 2, landing)
    log_rollups.daily_rollup_stream(spark, landing, log.schema, f"{run}/p", f"{run}/ck")
    _stage(paths, 5, landing)
    got = log_rollups.daily_rollup_stream(spark, landing, log.schema, f"{run}/p", f"{run}/ck")
    assert _rows(got.select(*la.daily_counts(log).columns)) == _rows(la.daily_counts(log))


def test_parse_log_matches_sql(spark, odd, sf001):
    for d in (odd, sf001):
        assert_same(log_storage.parse_prediction_log(spark, d), d, reference_sql("parse_prediction_log"))


def test_parse_log_flags_broken_documents(spark):
    # made-up log rows: a cut-off document, a JSON null, an array and an old-style document
    docs = ['{"sleep_hours": 5, "note": "cut', "null", "[1]", '{"gender": 1, "bmi": 31.0, "sleep_hours": null}']
    rows = [(i, None, "u", 0, 0.1, 0.9, "low", "[]", d) for i, d in enumerate(docs)]
    schema = ("id long, ts timestamp, user_id string, prediction int, probability double, confidence double, "
              "risk_level string, triggers string, features string")
    from flarewatch.operators.log_parsing import parse_log

    out = {r.id: r for r in parse_log(spark.createDataFrame(rows, schema)).collect()}
    assert [out[i].features_ok for i in range(4)] == [False, False, False, True]
    assert all(out[i].sleep_hours is None and out[i].sex is None for i in range(4))
    assert out[3].bmi == 31.0 and out[3].triggers == []


def test_user_stream_equals_batch(spark, odd):
    assert_same(streams.stream_user_summary(spark, odd), odd, reference_sql("stream_user_summary"))


def test_uncommitted_attempt_is_ignored_and_kept(spark):
    from flarewatch.streaming.common import read_batches, write_batch_once

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    # a made-up leftover of a failed attempt: data files but no _SUCCESS marker
    leftover = os.path.join(base, "batch=0", "attempt=0")
    df.write.parquet(leftover)
    os.remove(os.path.join(leftover, "_SUCCESS"))
    write_batch_once(df.filter("x = 1"), os.path.join(base, "batch=0"))
    write_batch_once(df, os.path.join(base, "batch=0"))  # already committed: skipped
    assert [r.x for r in read_batches(spark, base).collect()] == [1]
    assert os.path.exists(leftover)


def test_user_window_equals_batch(spark, odd):
    assert_same(streams.stream_user_window(spark, odd), odd, reference_sql("user_summary"))


def test_a_backlog_of_files_is_one_batch(spark, odd):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{odd}/observations.parquet").repartition(5).write.parquet(f"{folder}/observations.parquet")
    valid = streams.stream_validate_observations(spark, folder, f"{folder}/run")
    assert_same(valid, odd, reference_sql("validate_observations"))
    assert [n for n in os.listdir(f"{folder}/run/out/valid") if n.startswith("batch=")] == ["batch=0"]
