"""How far the values of features have moved between two sets of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flarewatch.operators.ordering import running_total_before
from flarewatch.sources.tables import checkpointed


def value_drift(training: DataFrame, recent: DataFrame, features: Sequence[str]) -> DataFrame:
    """Values, means and the largest gap between the two cumulative shares, per feature.

    Rows are first counted per distinct value.  The gap is summed in whole
    numbers (each side's counts times the size of the other), so equal
    distributions are exactly 0 apart and separate ones exactly 1.
    """
    def cells(rows: DataFrame, is_recent: bool) -> DataFrame:
        pairs = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]
        return rows.select(F.inline(F.array(*pairs))).filter(F.col("value").isNotNull()).withColumn("recent", F.lit(is_recent))

    counted = checkpointed(cells(training, False).unionByName(cells(recent, True)).groupBy("feature", "value").agg(
        F.count_if(~F.col("recent")).alias("old"), F.count_if("recent").alias("new")))
    sizes = counted.groupBy("feature").agg(
        F.sum("old").alias("training_values"), F.sum("new").alias("recent_values"),
        (F.sum(F.col("value") * F.col("old")) / F.nullif(F.sum("old"), F.lit(0))).alias("training_mean"),
        (F.sum(F.col("value") * F.col("new")) / F.nullif(F.sum("new"), F.lit(0))).alias("recent_mean"))

    def times(count: str, size: str):
        return F.col(count).cast("decimal(19,0)") * F.col(size).cast("decimal(19,0)")

    # sizes has one row per feature: a proven bound for the broadcast.
    weighed = counted.join(F.broadcast(sizes.select("feature", "training_values", "recent_values")), "feature").select(
        "feature", "value", (times("old", "recent_values") - times("new", "training_values")).alias("gap"))
    gaps = running_total_before(weighed, ["feature"], ["value"], "gap", "gap_before").groupBy("feature").agg(
        F.max(F.abs(F.col("gap_before") + F.col("gap"))).cast("double").alias("largest"))
    pairs = F.col("training_values").cast("double") * F.col("recent_values")
    listed = training.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return listed.join(sizes, "feature", "left").join(gaps, "feature", "left").select(
        "feature", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("training_values", "recent_values")],
        "training_mean", "recent_mean", F.when(pairs > 0, F.col("largest") / pairs).alias("distance"))
