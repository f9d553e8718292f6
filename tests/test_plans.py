"""Physical-plan shape of the main jobs: the decisions that keep them
scalable are checked here so they do not regress silently."""

from __future__ import annotations

import pytest

from flarewatch.plans import evaluation, log_analytics, observations, training_data


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_and_columns_reach_the_scan(spark, sf001):
    p = plan_text(log_analytics.analytics_triggers(spark, sf001))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in p
    assert "ReadSchema: struct<ts:timestamp,prediction:int,triggers:string>" in p


def test_latest_per_user_limits_before_the_shuffle(spark, sf001):
    p = plan_text(log_analytics.user_recent_predictions(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_no_python_udf_in_analytics(spark, sf001):
    for job in (log_analytics.analytics_triggers, log_analytics.user_top_triggers, log_analytics.trigger_relative_risk,
                observations.compute_triggers, evaluation.roc_auc, training_data.rule_score):
        p = plan_text(job(spark, sf001))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_relative_risk_has_no_row_level_cross_product(spark, sf001):
    p = plan_text(log_analytics.trigger_relative_risk(spark, sf001))
    # the only nested-loop join joins per-trigger aggregates with a one-row total
    assert p.count("BroadcastNestedLoopJoin") == 1
    assert "CartesianProduct" not in p


@pytest.mark.parametrize("job", [log_analytics.user_top_triggers, log_analytics.user_summary])
def test_per_user_work_aggregates_map_side(spark, sf001, job):
    p = plan_text(job(spark, sf001))
    assert "partial_count" in p


def test_dedupe_aggregates_map_side(spark, sf001):
    p = plan_text(observations.dedupe_observations(spark, sf001))
    assert "partial_first" in p or "partial_" in p


def test_partitioned_log_is_pruned_by_date(spark, sf001, tmp_path_factory):
    from flarewatch.functions.time import utc_date
    from flarewatch.plans.log_analytics import trailing

    folder = str(tmp_path_factory.mktemp("log") / "table")
    log = spark.read.parquet(f"{sf001}/prediction_log.parquet")
    log.withColumn("date", utc_date("ts")).write.partitionBy("date").parquet(folder)
    stored = spark.read.parquet(folder)
    window = trailing(stored)
    assert "PartitionFilters: [isnotnull(date" in plan_text(window)
    assert window.count() == trailing(log).count()


@pytest.mark.parametrize("name", ["daily_summary_counts", "analytics_overview", "user_recent_predictions"])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf001, name):
    from flarewatch.plans import reference_sql
    from tests.frames import assert_same

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = getattr(log_analytics, name)(spark, sf001)
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows
    assert_same(spark.createDataFrame(rows, df.schema), sf001, reference_sql(name))


def _sweep_jobs():
    from flarewatch.plans import evaluation as ev
    from flarewatch.plans import log_analytics as la
    from flarewatch.plans import observations as ob
    from flarewatch.plans import training_data as td
    from flarewatch.plans import training_history as th

    return [la.analytics_overview, la.analytics_triggers, la.analytics_combinations, la.trigger_statistics,
            la.trigger_relative_risk, la.combination_stats, la.combination_keys, la.top_trigger_correlation,
            la.user_summary, la.user_top_triggers, la.user_recent_predictions, la.user_insights, la.user_log_scan,
            la.log_window_scan, la.trigger_names_7, la.trigger_names_9, la.daily_summary_counts,
            la.daily_trigger_rollup, la.recompute_confidence_risk, ob.dedupe_observations, ob.observation_rejects,
            ob.reject_reason_counts, ob.compute_triggers, td.class_balance, td.column_profile,
            td.approx_column_profile, td.check_training_columns, td.impute_training_medians,
            td.approx_impute_medians, td.stratified_split, td.standardise_features, td.rule_score,
            td.bmi_band_lookup, ev.confusion_metrics, ev.class_report, ev.roc_auc, ev.model_comparison,
            th.latest_model_run, th.quality_gate, th.retrain_check, th.training_history_union,
            th.feature_importance_report, th.importance_ranking, th.category_importance_totals,
            th.model_info_report]


def test_no_job_plans_a_cartesian_product_or_python(spark, sf0001):
    for job in _sweep_jobs():
        p = plan_text(job(spark, sf0001))
        assert "CartesianProduct" not in p, job.__name__
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, job.__name__
