"""Streaming jobs over the tables of a data folder.

Each job streams one table (a landing folder in production, a single file
here) in batches of bounded size, however many files they are, runs until the
available input is consumed, and returns the committed result.  Checkpoints and outputs live in a fresh run folder under the work
folder unless given.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from flarewatch.functions.rules import load_rules
from flarewatch.functions.time import DEFAULT_DAYS
from flarewatch.plans.log_analytics import NAME_RULES
from flarewatch.sources.models import load
from flarewatch.sources.tables import new_run_dir, output_dir, path_exists, read_table, table_path
from flarewatch.streaming import log_rollups, observations, user_state


def _schema(spark, data_dir, table):
    return read_table(spark, data_dir, table).schema


def stream_validate_observations(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Valid requests from the observation stream, exactly once per request;
    rejected ones go to a quarantine output with reasons."""
    run = run_dir or new_run_dir(spark, "stream_validate")
    valid, _ = observations.validate_stream(
        spark, table_path(data_dir, "observations"), _schema(spark, data_dir, "observations"), f"{run}/out",
        f"{run}/checkpoint", max_files_per_trigger=None)
    return valid


def stream_score_observations(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Scored requests from the observation stream with the saved model fixed
    for the run; quarantine and log outputs written per batch."""
    from flarewatch.plans.training import model_path

    run = run_dir or new_run_dir(spark, "stream_score")
    if not path_exists(spark, f"{run}/model/_SUCCESS"):  # a restart goes on with the model it began with
        spark.createDataFrame([(model_path(spark, data_dir),)], "value string").write.mode("append").text(f"{run}/model")
    model = load(spark.read.text(f"{run}/model").first()[0])
    rules = load_rules(read_table(spark, data_dir, "trigger_rules"), "primary")
    return observations.score_stream(
        spark, table_path(data_dir, "observations"), _schema(spark, data_dir, "observations"), model, rules,
        f"{run}/out", f"{run}/checkpoint", output_dir(spark, "stream_prediction_log", table_path(data_dir, "observations")),
        max_files_per_trigger=None)


def stream_daily_rollup(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Daily risk-level counts from the prediction log read as a stream."""
    run = run_dir or new_run_dir(spark, "stream_daily")
    return log_rollups.daily_rollup_stream(
        spark, table_path(data_dir, "prediction_log"), _schema(spark, data_dir, "prediction_log"), f"{run}/partials",
        f"{run}/checkpoint", max_files_per_trigger=None)


def stream_trigger_frequency(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Daily counts of each stored trigger from the prediction log read as a stream."""
    run = run_dir or new_run_dir(spark, "stream_triggers")
    return log_rollups.trigger_rollup_stream(
        spark, table_path(data_dir, "prediction_log"), _schema(spark, data_dir, "prediction_log"), f"{run}/partials",
        f"{run}/checkpoint", max_files_per_trigger=None)


def stream_user_summary(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per-user totals and flare rate kept from the prediction log read as a stream."""
    run = run_dir or new_run_dir(spark, "stream_users")
    return log_rollups.user_rollup_stream(
        spark, table_path(data_dir, "prediction_log"), _schema(spark, data_dir, "prediction_log"), f"{run}/partials",
        f"{run}/checkpoint", max_files_per_trigger=None)


def stream_user_window(spark: SparkSession, data_dir: str, run_dir: str | None = None, as_of=None,
                       days: int = DEFAULT_DAYS) -> DataFrame:
    """Per-user totals and flare rate over a trailing window, kept from the prediction log read as a stream.

    Called again with the same ``run_dir``, it reads only new files; a later ``as_of`` takes out rows that left the window.
    """
    run = run_dir or new_run_dir(spark, "stream_user_window")
    return log_rollups.user_window_stream(
        spark, table_path(data_dir, "prediction_log"), _schema(spark, data_dir, "prediction_log"), f"{run}/partials",
        f"{run}/checkpoint", as_of, days, max_files_per_trigger=None)


def stream_user_recent(spark: SparkSession, data_dir: str, run_dir: str | None = None, as_of=None,
                       days: int = DEFAULT_DAYS) -> DataFrame:
    """Each user's fifteen latest predictions over a trailing window, kept from the prediction log read as a stream.

    Called again with the same ``run_dir``, it reads only new files.
    """
    run = run_dir or new_run_dir(spark, "stream_user_recent")
    return user_state.recent_stream(
        spark, table_path(data_dir, "prediction_log"), _schema(spark, data_dir, "prediction_log"),
        load_rules(read_table(spark, data_dir, "trigger_rules"), NAME_RULES), f"{run}/checkpoint", as_of, days,
        max_files_per_trigger=None)


def stream_flare_sessions(spark: SparkSession, data_dir: str, run_dir: str | None = None, gap: timedelta = timedelta(days=7)) -> DataFrame:
    """Each user's flare sessions, kept from the prediction log read as a stream, late rows included."""
    run = run_dir or new_run_dir(spark, "stream_flare_sessions")
    return user_state.flare_session_stream(
        spark, table_path(data_dir, "prediction_log"), _schema(spark, data_dir, "prediction_log"), f"{run}/checkpoint", gap,
        max_files_per_trigger=None)
