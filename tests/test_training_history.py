"""Training history, quality gate, retrain decision, importances, summary upserts."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from flarewatch.operators import runs as rn
from flarewatch.operators import summary as sm
from flarewatch.plans import reference_sql
from flarewatch.plans import training_history as jobs
from tests.frames import assert_same

SQL_CHECKED_JOBS = ["latest_model_run", "quality_gate", "retrain_check", "training_history_union",
               "feature_importance_report", "importance_ranking", "category_importance_totals", "model_info_report",
               "model_threshold_report",
               "daily_summary_upsert", "daily_summary_refresh"]


@pytest.mark.parametrize("name", SQL_CHECKED_JOBS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, folder):
    import os

    from tests.conftest import data_root

    d = os.path.join(data_root(), folder)
    assert_same(getattr(jobs, name)(spark, d), d, reference_sql(name))


RUNS_SCHEMA = ("run_id long, trained_at timestamp, model_type string, accuracy double, f1_score double, auc double, "
               "training_samples long, test_samples long, total_samples long, n_features int, branch string, "
               "features array<string>, feature_importances string, status string")


def _utc(*a):
    return datetime(*a, tzinfo=timezone.utc)


def _runs(spark, rows):
    full = [(r[0], r[1], r[2], r[3], 0.0, r[4], 0, 0, r[5], None, None, None, None, "success") for r in rows]
    return spark.createDataFrame(full, RUNS_SCHEMA)


def _current(spark, n):
    return spark.createDataFrame([(n,)], "current_samples long")


@pytest.mark.parametrize("samples,days,acc,expected", [
    (1049, 6, 0.70, []), (1050, 6, 0.70, ["new_data"]), (1000, 7, 0.70, ["time_based"]),
    (1000, 6, 0.6999, ["performance"]),
])
def test_retrain_boundaries(spark, samples, days, acc, expected):
    as_of = _utc(2026, 1, 1)
    runs = _runs(spark, [(1, datetime.fromtimestamp(as_of.timestamp() - days * 86400 - 1, timezone.utc),
                          "gradient_boosting", acc, 0.9, 1000)])
    r = rn.retrain_decision(_current(spark, samples), runs, as_of).collect()[0]
    assert r.reasons == expected and r.should_retrain == bool(expected)


def test_retrain_without_history(spark):
    runs = _runs(spark, []).limit(0)
    r = rn.retrain_decision(_current(spark, 10), runs, _utc(2026, 1, 1), force=True).collect()[0]
    assert r.reasons == ["forced", "initial"] and r.new_samples is None and r.prev_accuracy is None


def test_whole_days_not_calendar_days(spark):
    runs = _runs(spark, [(1, _utc(2025, 12, 30, 1), "gradient_boosting", 0.9, 0.9, 10)])
    r = rn.retrain_decision(_current(spark, 10), runs, _utc(2026, 1, 1)).collect()[0]
    assert r.days_since == 1


@pytest.mark.parametrize("acc,auc,prev,min_imp,valid", [
    (0.70, 0.75, None, 0.0, True), (0.6999, 0.75, None, 0.0, False), (0.70, 0.7499, None, 0.0, False),
    (0.80, 0.80, 0.80, 0.0, True), (0.80, 0.80, 0.80, 0.01, False),
])
def test_quality_gate_boundaries(spark, acc, auc, prev, min_imp, valid):
    rows = ([(1, _utc(2025, 1, 1), "gb", prev, 0.9, 1)] if prev is not None else []) + [
        (2, _utc(2025, 1, 2), "gb", acc, auc, 1)]
    out = {r.run_id: r for r in rn.quality_gate(_runs(spark, rows), min_improvement=min_imp).collect()}
    assert out[2].valid is valid


def test_upsert_fixture_and_idempotence(spark):
    schema = ("date date, model_accuracy double, updated_at timestamp, total_predictions long, high_risk_count long, "
              "moderate_risk_count long, low_risk_count long")
    cur = spark.createDataFrame([(date(2024, 1, 1), 0.80, _utc(2024, 1, 1), 7, 1, 2, 4)], schema)
    inc = spark.createDataFrame([(date(2024, 1, 1), 0.85, _utc(2024, 1, 1, 9)), (date(2024, 1, 2), 0.90, _utc(2024, 1, 2))],
                                "date date, model_accuracy double, updated_at timestamp")
    once = sm.upsert_accuracy(cur, inc)
    got = {r.date: r for r in once.collect()}
    assert got[date(2024, 1, 1)].model_accuracy == 0.85 and got[date(2024, 1, 1)].total_predictions == 7
    assert got[date(2024, 1, 2)].total_predictions == 0
    twice = sm.upsert_accuracy(once, inc)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_importance_report_without_importances(spark, sf001):
    runs = spark.read.parquet(f"{sf001}/model_runs.parquet").withColumn("feature_importances", F.lit(None).cast("string"))
    latest = rn.latest_importances(runs)
    cat = spark.read.parquet(f"{sf001}/feature_catalog.parquet")
    rows = rn.importance_report(latest, ["age", "bmi"], cat).collect()
    assert {(r.feature, r.importance, r.category) for r in rows} == {("age", 0.0, "unknown"), ("bmi", 0.0, "unknown")}


def test_settings_overlay():
    s = rn.RetrainSettings().overlay({"min_new_samples": 100})
    assert (s.min_new_samples, s.min_accuracy) == (100, 0.70)
    with pytest.raises(ValueError, match="retrain"):
        rn.RetrainSettings().overlay({"retrain": {"min_new_samples": 100}})
