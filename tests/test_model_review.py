"""Episode history, drift, backtest, second scoring of the log and repeated retraining."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from flarewatch.operators.drift import value_drift
from flarewatch.operators.episodes import latest_episodes
from flarewatch.plans import model_review, reference_sql, training_history
from tests.frames import assert_same


def _expected_episodes(requests, log):
    """Walk through each user's history, one request at a time."""
    found = {}
    for r in requests:
        start = end = None
        flaring = False
        history = sorted((p.ts, p.id, p.prediction) for p in log if p.user_id == r.user_id and p.ts < r.received_at)
        for ts, _, prediction in history if r.user_id is not None else []:
            if prediction == 1:
                start, end = (start if flaring else ts), ts
            flaring = prediction == 1
        found[r.obs_id] = (None, None) if end is None else ((end - start).days, (r.received_at - end).days)
    return found


@pytest.mark.parametrize("tasks", ["1", "8", "40"])
def test_episodes_equal_a_walk_through_the_history(spark, tasks):
    # made-up users: a busy one whose rows span tasks, quiet ones, and requests without a user
    t0 = datetime(2025, 3, 1)
    log = spark.range(900).select(
        "id", (F.lit(t0) + F.make_dt_interval(hours=F.pmod(F.xxhash64("id"), F.lit(3000)))).alias("ts"),
        F.when(F.col("id") % 3 > 0, "busy").otherwise(F.concat(F.lit("u"), F.col("id") % 20)).alias("user_id"),
        (F.pmod(F.xxhash64(F.col("id") + 7), F.lit(5)) > 1).cast("int").alias("prediction"))
    requests = spark.range(200).select(
        F.col("id").alias("obs_id"), (F.lit(t0) + F.make_dt_interval(hours=F.col("id") * 16)).alias("received_at"),
        F.when(F.col("id") % 4 == 0, None).when(F.col("id") % 4 == 1, F.concat(F.lit("u"), F.col("id") % 23))
        .otherwise("busy").alias("user_id"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.obs_id: (r.logged_duration, r.logged_days_since) for r in latest_episodes(requests, log).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == _expected_episodes(requests.collect(), log.collect())


def test_episode_history_has_every_valid_request(spark, odd):
    got = model_review.episode_history(spark, odd)
    rows = got.collect()
    log = spark.read.parquet(f"{odd}/prediction_log.parquet").select("id", "ts", "user_id", "prediction").collect()
    assert {r.obs_id: (r.logged_duration, r.logged_days_since) for r in rows} == _expected_episodes(rows, log)
    from flarewatch.plans import observations

    assert len(rows) == observations.validate_observations(spark, odd).count()


def test_drift_is_the_largest_gap_between_cumulative_shares(spark):
    schema = "same double, apart double, mixed double, empty double, one_sided double"
    old = spark.createDataFrame([(1.0, 1.0, 1.0, None, 5.0), (2.0, 2.0, 2.0, None, None), (None, None, 2.0, None, 6.0)], schema)
    new = spark.createDataFrame([(1.0, 3.0, 2.0, None, None), (2.0, 4.0, 9.0, None, None)], schema)
    got = {r.feature: r for r in value_drift(old, new, old.columns).collect()}
    assert (got["same"].distance, got["apart"].distance) == (0.0, 1.0)
    # after 1: 1/3 against 0; after 2: 3/3 against 1/2
    assert got["mixed"].distance == pytest.approx(0.5) and got["mixed"].training_mean == pytest.approx(5 / 3)
    assert tuple(got["empty"]) == ("empty", 0, 0, None, None, None)
    assert tuple(got["one_sided"]) == ("one_sided", 2, 0, 5.5, None, None)


def test_feature_drift_covers_the_model_features(spark, odd):
    rows = model_review.feature_drift(spark, odd).collect()
    assert len(rows) == 14 and all(r.distance is None or 0 <= r.distance <= 1 for r in rows)


def test_model_insights_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(training_history.model_insights(spark, folder), folder, reference_sql("model_insights"))
