"""Daily summary table: upsert of model accuracy and refresh of counts.

The summary is keyed by date.  Parquet has no MERGE, so an upsert is a full
outer join of the current version with the incoming rows, written as a new
version; re-running it on the same inputs yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flarewatch.functions.time import utc_date

SUMMARY_COLUMNS = [
    "date",
    "model_accuracy",
    "updated_at",
    "total_predictions",
    "high_risk_count",
    "moderate_risk_count",
    "low_risk_count",
]
COUNT_COLUMNS = ["total_predictions", "high_risk_count", "moderate_risk_count", "low_risk_count"]


def latest_accuracy_per_day(runs: DataFrame) -> DataFrame:
    """Per UTC date of ``trained_at``: accuracy and time of the day's latest run."""
    return (
        runs.groupBy(utc_date("trained_at").alias("date"))
        .agg(F.max_by(F.struct("accuracy", "trained_at"), F.struct("trained_at", "run_id")).alias("r"))
        .select("date", F.col("r.accuracy").alias("model_accuracy"), F.col("r.trained_at").alias("updated_at"))
    )


def upsert_accuracy(summary: DataFrame, incoming: DataFrame) -> DataFrame:
    """Matched dates take the incoming accuracy and time and keep their counts;
    new dates get zero counts; other dates are unchanged."""
    cur = summary.select(*SUMMARY_COLUMNS).alias("cur")
    inc = incoming.select("date", "model_accuracy", "updated_at").alias("inc")
    j = cur.join(inc, F.col("cur.date") == F.col("inc.date"), "full_outer")
    matched_new = F.col("inc.date").isNotNull()
    return j.select(
        F.coalesce("inc.date", "cur.date").alias("date"),
        F.when(matched_new, F.col("inc.model_accuracy")).otherwise(F.col("cur.model_accuracy")).alias(
            "model_accuracy"
        ),
        F.when(matched_new, F.col("inc.updated_at")).otherwise(F.col("cur.updated_at")).alias("updated_at"),
        *[F.coalesce(F.col(f"cur.{c}"), F.lit(0).cast("bigint")).alias(c) for c in COUNT_COLUMNS],
    )


def refresh_counts(summary: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace the four counts of dates that have log rows; insert missing
    dates with null accuracy and time; keep the rest."""
    cur = summary.select(*SUMMARY_COLUMNS).alias("cur")
    new = counts.select("date", *COUNT_COLUMNS).alias("new")
    j = cur.join(new, F.col("cur.date") == F.col("new.date"), "full_outer")
    has_log = F.col("new.date").isNotNull()
    return j.select(
        F.coalesce("new.date", "cur.date").alias("date"),
        F.col("cur.model_accuracy").alias("model_accuracy"),
        F.col("cur.updated_at").alias("updated_at"),
        *[F.when(has_log, F.col(f"new.{c}")).otherwise(F.col(f"cur.{c}")).alias(c) for c in COUNT_COLUMNS],
    )
