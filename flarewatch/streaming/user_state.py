"""What is known of each user, kept while the log is read as a stream.

Each batch is reduced to what may change a user's result, the latest rows or
parts of flare sessions, and written under its number beside the read position.
Results join what all batches left, so they never depend on the order of
arrival, and every row counts once across restarts.  Now and then the parts are
folded into a snapshot.

An account may own a third of the log.  Rows are therefore reduced before they
are sent to the task that joins those of a user.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flarewatch.functions.rules import Rule
from flarewatch.functions.time import DEFAULT_DAYS, in_trailing_window
from flarewatch.operators.users import described, latest_per_user
from flarewatch.streaming.common import fold_batches, parquet_stream, read_batches, run_available, write_batch_once

_RECENT = "user_id string, id long, ts timestamp, prediction int, confidence double, pain_score int, trigger_names array<string>"
_PARTS = "user_id string, slot long, started long, ended long, flares long, peak double"
_SESSIONS = "array<struct<started: long, ended: long, flares: long, peak: double>>"


def _kept(stream: DataFrame, reduce: Callable[[DataFrame], DataFrame], combine: Callable[[DataFrame], DataFrame], schema: str,
          checkpoint: str, spark: SparkSession) -> DataFrame:
    """What ``reduce`` has left of all batches so far; ``combine`` merges it into fewer rows of the same meaning."""
    kept = f"{checkpoint}/kept"
    run_available(stream, lambda batch, batch_id: write_batch_once(reduce(batch), f"{kept}/batch={batch_id}"), checkpoint)
    fold_batches(spark, kept, combine)
    return read_batches(spark, kept, schema)


def recent_stream(spark: SparkSession, source: str, schema: StructType, rules: Sequence[Rule], checkpoint: str, as_of=None,
                  days: int = DEFAULT_DAYS, k: int = 15, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Read new files of the log, then return each user's ``k`` latest rows in the trailing window.

    Any ``as_of`` may be asked for at any time: the window has no upper end, so
    it only leaves out rows of the kept lists.
    """
    rows = parquet_stream(spark, source, schema, max_files_per_trigger).select(
        "user_id", "id", "ts", "prediction", "confidence", "features")

    def latest(rows: DataFrame) -> DataFrame:
        return latest_per_user(rows, k).drop("position")

    kept = _kept(rows, lambda batch: described(latest(batch), rules).drop("features"), latest, _RECENT, checkpoint, spark)
    return latest_per_user(kept.filter(in_trailing_window("ts", as_of, days)), k).select(
        "user_id", F.col("position").cast("int"), "id", "ts", "prediction", "confidence", "pain_score", "trigger_names")


def joined_sessions(parts: list[tuple], gap: int) -> list[tuple]:
    """Join parts ``(first, last, flares, peak)`` of one user that lie less than ``gap`` apart."""
    joined: list[tuple] = []
    for first, last, flares, peak in sorted(parts):
        if joined and first - joined[-1][1] < gap:
            before = joined.pop()
            first, last, flares, peak = before[0], max(before[1], last), before[2] + flares, max(before[3], peak)
        joined.append((first, last, flares, peak))
    return joined


def _merged_parts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("user_id", "slot").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("flares").alias("flares"), F.max("peak").alias("peak"))


def flare_session_stream(spark: SparkSession, source: str, schema: StructType, checkpoint: str, gap: timedelta = timedelta(days=7),
                         max_files_per_trigger: int | None = 1) -> DataFrame:
    """Read new files of the log, then return each user's flare sessions.

    A session goes on as long as each flare comes less than ``gap`` after the
    one before.  No row is too late: one that arrives last may open, lengthen or join sessions.
    Time is cut into slots as long as ``gap``: flares of one slot always share a
    session, so a user has one part for each slot at most, however many flares.
    """
    width = gap // timedelta(microseconds=1)
    if width < 1:
        raise ValueError("gap must be positive")
    moment = F.unix_micros("ts")
    flares = parquet_stream(spark, source, schema, max_files_per_trigger).filter("prediction = 1").select(
        "user_id", (moment - F.pmod(moment, F.lit(width))).alias("slot"), moment.alias("started"), moment.alias("ended"),
        F.lit(1).cast("long").alias("flares"), F.col("probability").alias("peak"))
    kept = _kept(flares, _merged_parts, _merged_parts, _PARTS, checkpoint, spark)
    join = F.udf(lambda parts: joined_sessions(parts, width), _SESSIONS)
    users = _merged_parts(kept).groupBy("user_id").agg(F.collect_list(F.struct("started", "ended", "flares", "peak")).alias("parts"))
    return users.select("user_id", F.inline(join("parts"))).select(
        "user_id", F.timestamp_micros("started").alias("session_start"), F.timestamp_micros("ended").alias("session_end"),
        "flares", F.col("peak").alias("peak_probability"))
