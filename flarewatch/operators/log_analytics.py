"""Analytics over the prediction log: overview, triggers, combinations, risk.

Every operator takes the log (already restricted to the rows of interest,
usually a trailing window) and returns a small aggregated DataFrame.  Totals
that a ratio needs come from a one-row aggregate joined back by broadcast,
never from an action on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flarewatch.functions.json import distinct_trigger_names, log_triggers
from flarewatch.functions.scoring import safe_ratio
from flarewatch.functions.time import utc_date
from flarewatch.sources.tables import checkpointed

COMBINATION_SEPARATOR = " + "


def _flare(col: str = "prediction"):
    return F.col(col) == 1


def _row_totals(log: DataFrame) -> DataFrame:
    return log.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(_flare()).alias("_flares"),
    )


def overview(log: DataFrame, period_days: int) -> DataFrame:
    """Count, flare rate, high-risk count and mean confidence; zeros when empty."""
    return log.agg(
        F.count(F.lit(1)).alias("total_predictions"),
        F.coalesce(F.avg(_flare().cast("double")), F.lit(0.0)).alias("flare_rate"),
        F.count_if(F.col("risk_level") == "high").alias("high_risk_count"),
        F.coalesce(F.avg("confidence"), F.lit(0.0)).alias("avg_confidence"),
    ).withColumn("period_days", F.lit(period_days).cast("int"))


def trigger_elements(log: DataFrame, *keep: str) -> DataFrame:
    """One row per stored trigger element (``e``), with the requested columns."""
    return log.select(*keep, F.explode(log_triggers(log)).alias("e"))


def trigger_frequency(log: DataFrame) -> DataFrame:
    """Per stored trigger name: count, share of rows, severity split, flare share."""
    per_name = (
        trigger_elements(log, "prediction")
        .groupBy(F.col("e.trigger").alias("trigger"))
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.count_if(F.col("e.severity") == "high").alias("high_count"),
            F.count_if(F.col("e.severity") == "moderate").alias("moderate_count"),
            F.count_if(F.col("e.severity") == "low").alias("low_count"),
            F.avg(_flare().cast("double")).alias("flare_correlation"),
        )
    )
    return per_name.crossJoin(F.broadcast(_row_totals(log))).select(
        "trigger",
        "count",
        safe_ratio(F.col("count"), F.col("_rows")).alias("frequency"),
        "high_count",
        "moderate_count",
        "low_count",
        "flare_correlation",
    )


def trigger_statistics(log: DataFrame) -> DataFrame:
    """Per name (``''`` when absent): count, percentage, severities (``'low'``
    when absent), mean impact (0.0 when absent), and the distinct-name count.

    The table of names is stored, so that counting it does not parse the log again.
    """
    el = trigger_elements(log).select(
        F.coalesce(F.col("e.trigger"), F.lit("")).alias("trigger"),
        F.coalesce(F.col("e.severity"), F.lit("low")).alias("severity"),
        F.coalesce(F.col("e.impact_score"), F.lit(0.0)).alias("impact"),
    )
    per_name = checkpointed(el.groupBy("trigger").agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(F.col("severity") == "high").alias("high_count"),
        F.count_if(F.col("severity") == "moderate").alias("moderate_count"),
        F.count_if(F.col("severity") == "low").alias("low_count"),
        F.avg("impact").alias("average_impact_score"),
    ))
    unique = per_name.agg(F.count(F.lit(1)).alias("unique_triggers"))
    return (
        per_name.crossJoin(F.broadcast(_row_totals(log)))
        .crossJoin(F.broadcast(unique))
        .select(
            "trigger",
            "count",
            (F.lit(100.0) * safe_ratio(F.col("count"), F.col("_rows"))).alias("percentage"),
            "high_count",
            "moderate_count",
            "low_count",
            "average_impact_score",
            "unique_triggers",
        )
    )


def _impact_category(f, n, big_f, big_n):
    """Category of ``RR = (f/n) / ((F-f)/(N-n))`` compared exactly as fractions.

    ``RR >= a/b`` iff ``b * f * (N - n) >= a * n * (F - f)`` when the absent
    rate is positive; an absent rate of zero makes RR 0 ('Low Impact').
    Products are taken in DECIMAL(38, 0) so they cannot overflow.
    """
    d = "decimal(38,0)"
    lhs = f.cast(d) * (big_n - n).cast(d)
    rhs = n.cast(d) * (big_f - f).cast(d)
    positive = (big_n > n) & (big_f > f)

    def at_least(a, b):
        return positive & (F.lit(b).cast(d) * lhs >= F.lit(a).cast(d) * rhs)

    return (
        F.when(at_least(2, 1), F.lit("Major Trigger"))
        .when(at_least(3, 2), F.lit("Moderate Trigger"))
        .when(at_least(6, 5), F.lit("Minor Trigger"))
        .otherwise(F.lit("Low Impact"))
    )


def trigger_relative_risk(log: DataFrame) -> DataFrame:
    """Flare rate with and without each stored trigger, relative risk, category.

    The absent side is derived as totals minus present, so no prediction x
    trigger cross product is ever formed.
    """
    per_name = (
        log.select("prediction", F.explode(distinct_trigger_names(log_triggers(log))).alias("trigger"))
        .groupBy("trigger")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(_flare()).alias("f"))
    )
    j = per_name.crossJoin(F.broadcast(_row_totals(log)))
    n, f, big_n, big_f = F.col("n"), F.col("f"), F.col("_rows"), F.col("_flares")
    present = safe_ratio(f, n)
    absent = safe_ratio(big_f - f, big_n - n)
    return j.select(
        "trigger",
        n.alias("occurrences"),
        present.alias("flare_rate_present"),
        absent.alias("flare_rate_absent"),
        F.when(absent > 0, present / absent).otherwise(F.lit(0.0)).alias("relative_risk"),
        _impact_category(f, n, big_f, big_n).alias("impact_category"),
    )


def combination_names(log: DataFrame) -> DataFrame:
    """Rows with two or more distinct stored trigger names, with ``names``
    sorted in byte order."""
    named = log.withColumn("names", F.array_sort(distinct_trigger_names(log_triggers(log))))
    return named.filter(F.size("names") >= 2)


def combination_keys(log: DataFrame) -> DataFrame:
    """Canonical combination key per prediction with at least two triggers."""
    return combination_names(log).select(
        "id",
        F.array_join("names", COMBINATION_SEPARATOR).alias("combination"),
        F.size("names").cast("int").alias("n_triggers"),
    )


def _combination_groups(log: DataFrame) -> DataFrame:
    return (
        combination_names(log)
        .groupBy("names")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.avg(_flare().cast("double")).alias("flare_rate"),
            F.avg("probability").alias("average_probability"),
        )
        .withColumn("combination", F.array_join("names", COMBINATION_SEPARATOR))
    )


def top_combinations(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent combinations (ties by key) and their flare rate."""
    return (
        _combination_groups(log)
        .orderBy(F.desc("count"), F.asc("combination"))
        .limit(k)
        .select("combination", "count", "flare_rate")
    )


def combination_stats(log: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` combinations with names, frequency, flare rate, mean
    probability and the number of distinct combinations in the input.

    The table of combinations is stored, so that counting it does not parse the log again.
    """
    groups = checkpointed(_combination_groups(log))
    total = groups.agg(F.count(F.lit(1)).alias("total_combinations"))
    top = groups.orderBy(F.desc("count"), F.asc("combination")).limit(k)
    return top.crossJoin(F.broadcast(total)).select(
        "combination",
        F.col("names").alias("triggers"),
        F.col("count").alias("frequency"),
        "flare_rate",
        "average_probability",
        "total_combinations",
    )


def daily_counts(log: DataFrame) -> DataFrame:
    """Per UTC date: total, counts per exact risk level, flares."""
    return log.groupBy(utc_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("total_predictions"),
        F.count_if(F.col("risk_level") == "high").alias("high_risk_count"),
        F.count_if(F.col("risk_level") == "moderate").alias("moderate_risk_count"),
        F.count_if(F.col("risk_level") == "low").alias("low_risk_count"),
        F.count_if(_flare()).alias("flare_count"),
    )


def daily_trigger_counts(log: DataFrame) -> DataFrame:
    """Per (UTC date, stored trigger name): elements, high ones, flares."""
    return (
        log.select(utc_date("ts").alias("date"), "prediction", F.explode(log_triggers(log)).alias("e"))
        .groupBy("date", F.col("e.trigger").alias("trigger"))
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.count_if(F.col("e.severity") == "high").alias("high_count"),
            F.count_if(_flare()).alias("flare_count"),
        )
    )
