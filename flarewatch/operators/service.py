"""Which saved model served when, and what was predicted in that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flarewatch.functions.time import utc_date


def service_periods(runs: DataFrame, min_accuracy: float = 0.70, min_auc: float = 0.75) -> DataFrame:
    """Runs that went into service: good enough, and no less accurate than the one they replaced.

    Accuracy in service thus never falls, so a run replaces the last one if no
    earlier good run was more accurate.  ``runs`` holds one row per training run of one model type.
    """
    order = Window.partitionBy("model_type").orderBy("trained_at", "run_id")
    good = runs.filter((F.col("accuracy") >= min_accuracy) & (F.col("auc") >= min_auc))
    best_before = F.max("accuracy").over(order.rowsBetween(Window.unboundedPreceding, -1))
    served = good.withColumn("_best", best_before).filter(F.col("_best").isNull() | (F.col("accuracy") >= F.col("_best")))
    return served.select("run_id", F.col("trained_at").alias("served_from"),
                         F.lead("trained_at").over(order).alias("served_until"), "accuracy")


def service_report(log: DataFrame, periods: DataFrame) -> DataFrame:
    """Volume, flare rate, mean probability and high-risk share of the log in each service period.

    A row without a run holds the predictions made before the first one, if there are any.
    Periods meet the log by date, and only those that share a date with a row are compared with it.
    """
    before = periods.agg(F.lit(None).cast("bigint").alias("run_id"), F.lit(None).cast("timestamp").alias("served_from"),
                         F.min("served_from").alias("served_until"), F.lit(None).cast("double").alias("accuracy"))
    span = log.agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    every = periods.unionByName(before).crossJoin(F.broadcast(span))  # one row
    first = F.greatest("served_from", "_first")  # nulls are left out
    last = F.least("served_until", "_last")
    days = every.filter(first <= last).select(
        "run_id", "served_from", "served_until", F.explode(F.sequence(utc_date(first), utc_date(last))).alias("_date"))
    inside = (F.coalesce(F.col("ts") >= F.col("served_from"), F.lit(True))
              & F.coalesce(F.col("ts") < F.col("served_until"), F.lit(True)))
    rows = log.select("ts", "prediction", "probability", "risk_level", utc_date("ts").alias("_date"))
    found = rows.join(days, "_date").filter(inside).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.avg((F.col("prediction") == 1).cast("double")).alias("flare_rate"),
        F.avg("probability").alias("mean_probability"),
        F.avg((F.col("risk_level") == "high").cast("double")).alias("high_risk_share"))
    joined = periods.unionByName(before).alias("p").join(found.alias("f"), F.col("p.run_id").eqNullSafe(F.col("f.run_id")), "left")
    return joined.filter(F.col("p.run_id").isNotNull() | F.col("predictions").isNotNull()).select(
        "p.run_id", "served_from", "served_until", "accuracy", F.coalesce("predictions", F.lit(0)).alias("predictions"),
        "flare_rate", "mean_probability", "high_risk_share")
