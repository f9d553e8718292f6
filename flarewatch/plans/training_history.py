"""Jobs over the training history and the daily summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flarewatch.functions.validation import MODEL_FEATURES
from flarewatch.operators import runs as rn
from flarewatch.operators import summary as sm
from flarewatch.operators.log_analytics import daily_counts
from flarewatch.sources.tables import new_run_dir, path_exists, read_table, write_version


def _runs(spark, data_dir):
    return read_table(spark, data_dir, "model_runs")


def recorded_runs(spark: SparkSession, data_dir: str, history_path: str | None = None) -> DataFrame:
    """The table ``model_runs``, with the history rows that training jobs appended to ``history_path``."""
    runs = _runs(spark, data_dir)
    if history_path and path_exists(spark, history_path):
        runs = runs.unionByName(spark.read.parquet(history_path), allowMissingColumns=True)
    return runs


def latest_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest run of each model type, with its number of runs."""
    return rn.latest_per_type(_runs(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str, min_accuracy: float = 0.70, min_auc: float = 0.75,
                 min_improvement: float = 0.00) -> DataFrame:
    """Every run checked against accuracy and AUC minimums and its improvement."""
    return rn.quality_gate(_runs(spark, data_dir), min_accuracy, min_auc, min_improvement)


def retrain_check(spark: SparkSession, data_dir: str, as_of=None, force: bool = False,
                  model_type: str = "gradient_boosting", min_new_samples: int = 50, min_days: int = 7,
                  min_accuracy: float = 0.70, history_path: str | None = None) -> DataFrame:
    """Whether the model must be retrained, with every reason."""
    current = read_table(spark, data_dir, "training_rows").agg(F.count(F.lit(1)).alias("current_samples"))
    return rn.retrain_decision(current, recorded_runs(spark, data_dir, history_path), as_of, force, model_type, min_new_samples,
                               min_days, min_accuracy)


def training_history_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two history row shapes in one layout."""
    return rn.history_union(_runs(spark, data_dir))


def feature_importance_report(spark: SparkSession, data_dir: str, features=MODEL_FEATURES) -> DataFrame:
    """Importance and category of every model feature from the latest run."""
    latest = rn.latest_importances(_runs(spark, data_dir))
    return rn.importance_report(latest, features, read_table(spark, data_dir, "feature_catalog"))


def importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest run's features ranked by importance, with catalog text."""
    latest = rn.latest_importances(_runs(spark, data_dir))
    return rn.importance_ranking(latest, read_table(spark, data_dir, "feature_catalog"))


def category_importance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total importance per catalog category for the latest run."""
    latest = rn.latest_importances(_runs(spark, data_dir))
    return rn.category_totals(latest, read_table(spark, data_dir, "feature_catalog"))


def model_info_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest run's metrics with its five most important features."""
    latest = rn.latest_importances(_runs(spark, data_dir))
    return rn.model_info(latest, read_table(spark, data_dir, "feature_catalog"))


def model_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest run's five most important features with the thresholds at which their triggers fire."""
    return rn.threshold_report(model_info_report(spark, data_dir), read_table(spark, data_dir, "trigger_rules"))


def model_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest run's performance and its five most important features, each with the trigger that it sets off."""
    latest = rn.latest_importances(_runs(spark, data_dir))
    return rn.model_insights(latest, read_table(spark, data_dir, "feature_catalog"), read_table(spark, data_dir, "trigger_rules"))


def _upserted(spark, data_dir):
    summary = read_table(spark, data_dir, "daily_summary")
    return sm.upsert_accuracy(summary, sm.latest_accuracy_per_day(_runs(spark, data_dir)))


def daily_summary_upsert(spark: SparkSession, data_dir: str, out_base: str | None = None) -> DataFrame:
    """Upsert each training day's latest accuracy into the summary, written as a new version."""
    path = write_version(_upserted(spark, data_dir), out_base or new_run_dir(spark, "daily_summary"))
    return spark.read.parquet(path)


def daily_summary_refresh(spark: SparkSession, data_dir: str, out_base: str | None = None) -> DataFrame:
    """Upserted summary with true daily counts from the log, written as a new version."""
    counts = daily_counts(read_table(spark, data_dir, "prediction_log"))
    refreshed = sm.refresh_counts(_upserted(spark, data_dir), counts)
    path = write_version(refreshed, out_base or new_run_dir(spark, "daily_summary"))
    return spark.read.parquet(path)
