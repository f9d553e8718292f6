"""Training history: latest runs, quality gates, retrain decisions, importances.

The history grows by one row per training run.  "Latest" is taken with
``max_by`` over a (trained_at, run_id) struct: an aggregate with partial
steps, not a sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flarewatch.functions.json import importance_map
from flarewatch.functions.time import as_utc, whole_days_between

RUN_ORDER = ("trained_at", "run_id")


@dataclass(frozen=True)
class RetrainSettings:
    """Thresholds of the retrain decision and of the quality gate, and how the data is split."""

    min_new_samples: int = 50
    days_between_retraining: int = 7
    min_accuracy: float = 0.70
    min_auc: float = 0.75
    min_improvement: float = 0.00
    test_size: float = 0.2
    random_state: int = 42

    def overlay(self, overrides: Mapping[str, Any] | None) -> RetrainSettings:
        """Shallow overlay of a flat mapping on these settings.

        Unknown keys (for example a nested section) are rejected instead of
        being silently ignored, so a misplaced setting cannot leave the
        defaults in force unnoticed.
        """
        if not overrides:
            return self
        unknown = set(overrides) - {f.name for f in fields(self)}
        if unknown:
            raise ValueError(f"unknown retrain settings: {', '.join(sorted(unknown))}")
        return replace(self, **overrides)


def _latest(*cols: str):
    return F.max_by(F.struct(*cols), F.struct(*RUN_ORDER))


def latest_per_type(runs: DataFrame) -> DataFrame:
    """Latest run of each model type and how many runs the type has."""
    return (
        runs.groupBy("model_type")
        .agg(
            _latest("run_id", "trained_at", "accuracy", "auc", "total_samples").alias("r"),
            F.count(F.lit(1)).alias("runs"),
        )
        .select("model_type", "r.run_id", "r.trained_at", "r.accuracy", "r.auc", "r.total_samples", "runs")
    )


def latest_run(runs: DataFrame, *cols: str) -> DataFrame:
    """One row with the requested fields of the latest run (all null when empty)."""
    return runs.agg(_latest(*cols).alias("r")).select(*[F.col(f"r.{c}").alias(c) for c in cols])


def quality_gate(runs: DataFrame, min_accuracy: float = 0.70, min_auc: float = 0.75,
                 min_improvement: float = 0.00) -> DataFrame:
    """Each run against accuracy and AUC minimums and its gain over the
    previous run of the same type."""
    w = Window.partitionBy("model_type").orderBy(*RUN_ORDER)
    prev = runs.withColumn("prev_accuracy", F.lag("accuracy").over(w))
    improvement = F.col("accuracy") - F.col("prev_accuracy")
    why = F.array_compact(
        F.array(
            F.when(F.col("accuracy") < F.lit(min_accuracy), F.lit("accuracy")),
            F.when(F.col("auc") < F.lit(min_auc), F.lit("auc")),
            F.when(improvement < F.lit(min_improvement), F.lit("improvement")),
        )
    )
    return prev.select(
        "run_id", "model_type", "prev_accuracy", improvement.alias("improvement"), why.alias("reasons")
    ).withColumn("valid", F.size("reasons") == 0)


def retrain_decision(current: DataFrame, runs: DataFrame, as_of: datetime | None = None, force: bool = False,
                     model_type: str = "gradient_boosting", min_new_samples: int = 50, min_days: int = 7,
                     min_accuracy: float = 0.70) -> DataFrame:
    """One row: should the model be retrained, and every reason that applies.

    ``current`` is a one-row DataFrame with ``current_samples``.
    """
    prev = latest_run(runs.filter(F.col("model_type") == model_type), "run_id", "trained_at", "accuracy",
                      "total_samples")
    row = current.crossJoin(prev)
    has_prev = F.col("run_id").isNotNull()
    new_samples = F.when(has_prev, F.col("current_samples") - F.col("total_samples"))
    days = F.when(has_prev, whole_days_between("trained_at", as_utc(as_of)))
    why = F.array_compact(
        F.array(
            F.lit("forced") if force else F.lit(None).cast("string"),
            F.when(~has_prev, F.lit("initial")),
            F.when(has_prev & (new_samples >= min_new_samples), F.lit("new_data")),
            F.when(has_prev & (days >= min_days), F.lit("time_based")),
            F.when(has_prev & (F.col("accuracy") < F.lit(min_accuracy)), F.lit("performance")),
        )
    )
    return row.select(
        (F.size(why) > 0).alias("should_retrain"),
        why.alias("reasons"),
        F.col("current_samples").cast("bigint").alias("current_samples"),
        new_samples.cast("bigint").alias("new_samples"),
        days.cast("bigint").alias("days_since"),
        F.when(has_prev, F.col("accuracy")).alias("prev_accuracy"),
    )


def history_union(runs: DataFrame) -> DataFrame:
    """Both history row shapes in one normalised layout."""
    keys = F.array_sort(F.json_object_keys("feature_importances"))
    names = F.coalesce(F.col("features"), keys, F.array().cast("array<string>"))
    return runs.select(
        "run_id", "trained_at", "model_type", "accuracy", "f1_score", "auc", "training_samples", "test_samples",
        "total_samples", "branch", "status",
        F.when(F.col("feature_importances").isNotNull(), F.lit("A")).otherwise(F.lit("B")).alias("shape"),
        names.alias("feature_names"),
        F.coalesce(F.col("n_features"), F.size(names)).cast("int").alias("n_features"),
    )


def latest_importances(runs: DataFrame) -> DataFrame:
    """One row for the latest run that has importances (none when no run has).

    Columns: run_id, trained_at, model_type, accuracy, f1_score, auc, n_features, importances (map).
    """
    latest = latest_run(
        runs.filter(F.col("feature_importances").isNotNull()),
        "run_id", "trained_at", "model_type", "accuracy", "f1_score", "auc", "n_features", "feature_importances",
    )
    return latest.filter(F.col("run_id").isNotNull()).select(
        "run_id", "trained_at", "model_type", "accuracy", "f1_score", "auc", "n_features",
        importance_map("feature_importances").alias("importances"),
    )


def importance_rows(latest: DataFrame) -> DataFrame:
    """One row per (feature, importance) of the latest run's importances."""
    return latest.select(
        "run_id", "model_type", "accuracy", "f1_score", "auc",
        F.explode("importances").alias("feature", "importance"),
    )


def importance_report(latest: DataFrame, features: Sequence[str], catalog: DataFrame) -> DataFrame:
    """Importance and category of every listed feature; 0.0 / 'other' when
    absent, and 'unknown' for all when no run has importances."""
    spark = latest.sparkSession
    listed = spark.createDataFrame([(f,) for f in features], "feature string")
    cat = catalog.select("feature", "category")
    # latest holds at most one row, so this condition-free left join is a
    # broadcast nested loop over one row.
    joined = listed.join(F.broadcast(latest.select("importances", F.lit(True).alias("_has"))), how="left")
    return joined.join(cat, "feature", "left").select(
        "feature",
        F.coalesce(F.element_at("importances", F.col("feature")), F.lit(0.0)).alias("importance"),
        F.when(F.col("_has").isNull(), F.lit("unknown")).otherwise(F.coalesce("category", F.lit("other"))).alias(
            "category"
        ),
    )


def importance_ranking(latest: DataFrame, catalog: DataFrame, top: int = 5) -> DataFrame:
    """Rank the run's features by importance and describe them from the catalog."""
    rows = importance_rows(latest)
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.join(catalog.select("feature", "category", "unit", "description"), "feature", "left").select(
        "rank",
        "feature",
        "importance",
        F.coalesce("category", F.lit("other")).alias("category"),
        "unit",
        F.coalesce("description", F.lit("No description")).alias("description"),
        (F.col("rank") <= top).alias("top5"),
    )


def category_totals(latest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog category: summed importance, feature count, top feature."""
    rows = importance_rows(latest).join(catalog.select("feature", "category"), "feature", "left").withColumn(
        "category", F.coalesce("category", F.lit("other"))
    )
    return rows.groupBy("category").agg(
        F.sum("importance").alias("total_importance"),
        F.count(F.lit(1)).cast("int").alias("n_features"),
        F.min_by("feature", F.struct((-F.col("importance")).alias("k"), F.col("feature"))).alias("top_feature"),
    )


def model_info(latest: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """The run's ``k`` most important features with category and trigger, and its metrics."""
    rows = importance_rows(latest)
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    top = rows.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return top.join(catalog.select("feature", "category", "trigger"), "feature", "left").select(
        "rank",
        "feature",
        "importance",
        F.coalesce("category", F.lit("other")).alias("category"),
        "trigger",
        "run_id",
        "model_type",
        "accuracy",
        "f1_score",
        "auc",
    )


def threshold_report(info: DataFrame, rules: DataFrame, rule_set: str = "primary") -> DataFrame:
    """Each feature of ``model_info`` with the rules that fire on it: comparison, value and severity limits.

    A feature with several rules has a row for each; one without any keeps its row, with nulls.
    """
    own = rules.filter(F.col("rule_set") == rule_set).select(
        "feature", F.col("trigger").alias("rule_trigger"), "op", F.col("value").alias("threshold"), "moderate", "high")
    return info.join(own, "feature", "left").select(
        "rank", "feature", "importance", "category", F.col("rule_trigger").alias("trigger"), "op", "threshold",
        "moderate", "high", "run_id")


_SIGNS = {"lt": "<", "gt": ">", "gte": ">=", "lte": "<=", "eq": "="}


def model_insights(latest: DataFrame, catalog: DataFrame, rules: DataFrame, rule_set: str = "primary") -> DataFrame:
    """The run's most important features, each with its first rule written out (such as ``< 6``), and its metrics."""
    first = rules.filter(F.col("rule_set") == rule_set).groupBy("feature").agg(
        F.min_by(F.struct("trigger", "op", "value"), F.struct("rule_no", "rule_id")).alias("rule"))
    sign = F.coalesce(*[F.when(F.col("rule.op") == op, F.lit(sign)) for op, sign in _SIGNS.items()])
    number = F.regexp_replace(F.format_string("%.12f", "rule.value"), r"\.?0+$", "")
    run = latest.select("trained_at", F.coalesce("n_features", F.lit(0)).alias("total_features"))
    top = model_info(latest, catalog).join(first, "feature", "left").join(catalog.select("feature", "unit"), "feature", "left")
    return top.crossJoin(F.broadcast(run)).select(  # one row
        "rank", "feature", "importance", "category", F.coalesce("rule.trigger", F.lit("Unknown")).alias("trigger_name"),
        F.when(F.col("rule").isNotNull(), F.concat_ws(" ", sign, number)).otherwise(F.lit("N/A")).alias("activation_threshold"),
        "unit", "run_id", "trained_at", "model_type", "accuracy", "auc", "f1_score", "total_features")
