"""Logged flare episodes of a user, as they stood when a scoring request arrived.

An episode is an unbroken run of flare predictions.  The latest one before a
request begins at the last prediction that opened a run and ends at the last
flare prediction, so both are values carried forward in time.  Rows are sorted
across tasks by user and time, so a busy user's rows spread over many tasks; a
task takes what came before its first user's rows from a table with at most one
row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flarewatch.functions.time import MICROS_PER_DAY
from flarewatch.sources.tables import checkpointed

# A request sees only earlier predictions, so it comes before those of the same instant.
_ORDER = ["at", "logged", "event_id"]


def _whole_days(start: str, end: str) -> Column:
    return F.floor((F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(MICROS_PER_DAY)).cast("bigint")


def latest_episodes(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Add ``logged_duration`` and ``logged_days_since`` to each request.

    They are the whole days that the user's latest episode before
    ``received_at`` lasted, and those since its last flare; null for a request
    without a user and for a user without an earlier flare.
    """
    arrived = requests.select(
        "user_id", F.col("received_at").alias("at"), F.lit(False).alias("logged"), F.col("obs_id").alias("event_id"),
        F.lit(None).cast("boolean").alias("flare"), F.struct(*requests.columns).alias("request"))
    predicted = log.filter(F.col("user_id").isNotNull()).select(
        "user_id", F.col("ts").alias("at"), F.lit(True).alias("logged"), F.col("id").alias("event_id"),
        F.coalesce(F.col("prediction") == 1, F.lit(False)).alias("flare"),
        F.lit(None).cast(arrived.schema["request"].dataType).alias("request"))
    events = checkpointed(
        arrived.unionByName(predicted).repartitionByRange("user_id", *_ORDER).withColumn("task", F.spark_partition_id()))

    in_task = Window.partitionBy("task", "user_id").orderBy(*_ORDER)
    events = events.withColumn(
        "before", F.last("flare", ignorenulls=True).over(in_task.rowsBetween(Window.unboundedPreceding, -1)))

    when_logged = F.when(F.col("logged"), F.struct(*_ORDER))
    slices = events.groupBy("task", "user_id").agg(
        F.min_by(F.struct("flare", "at"), when_logged).alias("first"),
        F.max_by("flare", when_logged).alias("last_flare"),
        F.max(F.when(F.col("flare"), F.col("at"))).alias("end"),
        F.max(F.when(F.col("flare") & ~F.col("before"), F.col("at"))).alias("start"))
    earlier = Window.partitionBy("user_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("carried_flare", F.last("last_flare", ignorenulls=True).over(earlier))
    opens = F.col("first.flare") & ~F.coalesce("carried_flare", F.lit(False))
    carried = slices.withColumn("start", F.coalesce("start", F.when(opens, F.col("first.at")))).select(
        "task", "user_id", "carried_flare", F.last("start", ignorenulls=True).over(earlier).alias("carried_start"),
        F.last("end", ignorenulls=True).over(earlier).alias("carried_end")).filter(F.col("carried_flare").isNotNull())

    # Only the first user of a task has rows in earlier tasks: at most one row per task is broadcast.
    known = events.join(F.broadcast(carried), ["task", "user_id"], "left")
    opened = F.col("flare") & ~F.coalesce("before", "carried_flare", F.lit(False))
    so_far = in_task.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = known.select(
        "logged", "request",
        F.coalesce(F.last(F.when(opened, F.col("at")), ignorenulls=True).over(so_far), "carried_start").alias("start"),
        F.coalesce(F.last(F.when(F.col("flare"), F.col("at")), ignorenulls=True).over(so_far), "carried_end").alias("end"))
    return found.filter(~F.col("logged")).withColumn("arrived", F.col("request.received_at")).select(
        "request.*", _whole_days("start", "end").alias("logged_duration"),
        _whole_days("end", "arrived").alias("logged_days_since"))
