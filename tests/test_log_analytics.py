"""Log analytics jobs against independent SQL, plus hand-computed fixtures."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from flarewatch.operators import log_analytics as la
from flarewatch.plans import log_analytics as jobs
from flarewatch.plans import reference_sql
from tests.frames import assert_same

SQL_CHECKED_JOBS = [
    "analytics_overview",
    "analytics_triggers",
    "analytics_combinations",
    "trigger_statistics",
    "trigger_relative_risk",
    "combination_stats",
    "combination_keys",
    "top_trigger_correlation",
    "user_summary",
    "user_top_triggers",
    "user_recent_predictions",
    "user_log_scan",
    "log_window_scan",
    "trigger_names_7",
    "trigger_names_9",
    "daily_summary_counts",
    "daily_trigger_rollup",
    "recompute_confidence_risk",
    "flare_warning_signs",
    "flare_explanations",
    "model_service_report",
]


def _log(spark, rows):
    schema = ("id long, ts timestamp, user_id string, prediction int, probability double, "
              "confidence double, risk_level string, triggers string, features string")
    return spark.createDataFrame(rows, schema)


def _t(*pairs):
    return "[" + ", ".join(f'{{"trigger": "{n}", "severity": "{s}", "impact_score": 0.1}}' for n, s in pairs) + "]"


def _utc(*a):
    return datetime(*a, tzinfo=timezone.utc)


@pytest.fixture()
def small_log(spark):
    rows = [
        (1, _utc(2024, 1, 30, 12), "u1", 1, 0.9, 0.93, "high", _t(("Poor Sleep", "high"), ("High Humidity", "moderate")), "{}"),
        (2, _utc(2024, 1, 20, 8), "u1", 0, 0.3, 0.68, "low", _t(("Poor Sleep", "moderate")), "{}"),
        (3, _utc(2024, 1, 15), "u2", 1, 0.6, 0.78, "high",
         _t(("Poor Sleep", "high"), ("High Humidity", "high"), ("Cold Weather", "moderate")), "{}"),
        (4, _utc(2024, 1, 10), "u2", 0, 0.4, 0.65, "moderate", "[]", "{}"),
        (5, _utc(2024, 1, 1), "u3", 0, 0.1, 0.91, "low", _t(("High Humidity", "moderate"), ("Cold Weather", "moderate")), "{}"),
        (6, _utc(2023, 12, 31, 23, 59, 59), "u3", 1, 0.8, 0.95, "high", _t(("Cold Weather", "high")), "{}"),
        # made-up broken rows: an object instead of an array, and cut-off text
        (7, _utc(2024, 1, 29), "u4", 0, 0.2, 0.85, "low", '{"trigger": "Cold Weather"}', "{"),
        (8, _utc(2024, 1, 29), "u4", 0, 0.2, 0.85, "low", '[{"trigger": "Cold', "{"),
    ]
    return _log(spark, rows).filter(F.col("ts") >= F.lit(_utc(2024, 1, 1)))


def test_overview_fixture(small_log):
    r = la.overview(small_log, 30).collect()[0]
    assert r.total_predictions == 7 and r.high_risk_count == 2
    assert r.flare_rate == pytest.approx(2 / 7)


def test_overview_empty(small_log):
    r = la.overview(small_log.limit(0), 30).collect()[0]
    assert tuple(r) == (0, 0.0, 0, 0.0, 30)


def test_frequency_counts_rows_without_triggers(small_log):
    got = {r.trigger: r for r in la.trigger_frequency(small_log).collect()}
    assert set(got) == {"Poor Sleep", "High Humidity", "Cold Weather"}
    assert got["High Humidity"]["count"] == 3 and got["High Humidity"].frequency == pytest.approx(3 / 7)
    assert (got["Poor Sleep"].high_count, got["Poor Sleep"].moderate_count) == (2, 1)
    assert got["Cold Weather"].flare_correlation == pytest.approx(0.5)


def test_relative_risk_fixture(small_log):
    got = {r.trigger: r for r in la.trigger_relative_risk(small_log).collect()}
    cw = got["Cold Weather"]
    # present 1/2, absent 1/5 -> RR 2.5
    assert cw.flare_rate_present == pytest.approx(0.5) and cw.flare_rate_absent == pytest.approx(0.2)
    assert cw.impact_category == "Major Trigger"
    ps = got["Poor Sleep"]
    assert ps.flare_rate_absent == 0.0 and ps.relative_risk == 0.0 and ps.impact_category == "Low Impact"


def test_relative_risk_threshold_is_exact(spark):
    # present 3/4, absent 1/2 -> RR exactly 1.5
    rows = [(i, _utc(2024, 1, 2), "u", p, 0.5, 0.65, "low", _t(("A", "high")) if a else "[]", "{}")
            for i, (a, p) in enumerate([(1, 1), (1, 1), (1, 1), (1, 0), (0, 1), (0, 0)])]
    r = la.trigger_relative_risk(_log(spark, rows)).collect()[0]
    assert r.impact_category == "Moderate Trigger"


def test_combination_key_is_order_free(spark):
    rows = [(1, _utc(2024, 1, 2), "u", 1, 0.5, 0.65, "low", _t(("b", "high"), ("B", "low"), ("a", "low")), "{}"),
            (2, _utc(2024, 1, 2), "u", 0, 0.5, 0.65, "low", _t(("a", "high"), ("b", "low"), ("B", "low"), ("a", "x")), "{}")]
    got = {r.id: r for r in la.combination_keys(_log(spark, rows)).collect()}
    assert got[1].combination == got[2].combination == "B + a + b"
    assert got[1].n_triggers == 3


def test_user_insights_is_the_three_user_views(spark, sf001):
    doc = {r.user_id: r for r in jobs.user_insights(spark, sf001).collect()}
    summary = {r.user_id: r for r in jobs.user_summary(spark, sf001).collect()}
    assert doc.keys() == summary.keys()
    top = {}
    for r in jobs.user_top_triggers(spark, sf001).collect():
        top.setdefault(r.user_id, []).append((r.rank, r.trigger, r["count"], r.flare_correlation))
    recent = {}
    for r in jobs.user_recent_predictions(spark, sf001).collect():
        recent.setdefault(r.user_id, []).append((r.position, r.id))
    for user, d in doc.items():
        assert (d.total_predictions, d.flare_count) == (summary[user].total_predictions, summary[user].flare_count)
        assert [tuple(t) for t in d.top_triggers] == sorted(top.get(user, []))
        assert [(p.position, p.id) for p in d.recent_predictions] == sorted(recent[user])


@pytest.mark.parametrize("name", ["analytics_triggers", "trigger_relative_risk", "user_top_triggers",
                                  "daily_summary_counts", "daily_trigger_rollup"])
def test_jobs_over_the_typed_log_match_sql(spark, odd, name):
    from flarewatch.plans.log_storage import parse_prediction_log
    from flarewatch.sources.tables import new_run_dir

    run = new_run_dir(spark, "typed_log_test")
    parse_prediction_log(spark, odd, run_dir=run)
    got = getattr(jobs, name)(spark, odd, log_path=f"{run}/typed")
    assert_same(got, odd, reference_sql(name))


def test_text_after_a_json_document_breaks_it(spark):
    from flarewatch.functions.json import is_json_object, parse_features, parse_triggers

    # made-up documents with and without something after their last bracket
    df = spark.createDataFrame([('[{"trigger": "A"}]\n', '{"age": 4.0} \n'), ('[{"trigger": "A"}] x', '{"age": 4.0} junk')], "t string, f string")
    good, bad = df.select(parse_triggers("t").alias("t"), is_json_object("f").alias("ok"), parse_features("f", ["age"]).alias("f")).collect()
    assert good.t[0].trigger == "A" and good.ok and good.f.age == 4.0
    assert bad.t is None and not bad.ok and bad.f is None
