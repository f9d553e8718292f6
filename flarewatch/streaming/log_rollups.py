"""Rollups maintained from the prediction log read as a stream.

Each micro-batch is reduced to partial counts and written under its batch id;
the current totals are the sum of all committed partials.  Late back-filled
rows simply add to their own partials, so nothing is dropped as late and no
state store grows.  Now and then the partials are folded into a snapshot.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flarewatch.functions.time import DEFAULT_DAYS, utc_date, window_start
from flarewatch.operators import log_analytics as la
from flarewatch.streaming.common import FOLD_AFTER, fold_batches, parquet_stream, read_batches, run_available, write_batch_once

_USER_COUNTS = ["total_predictions", "flare_count"]


def _summed(parts: DataFrame, keys: Sequence[str], counts: Sequence[str]) -> DataFrame:
    return parts.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])


def _rollup_stream(spark: SparkSession, source: str, schema: StructType, out_dir: str, checkpoint: str,
                   partial: Callable[[DataFrame], DataFrame], keys: Sequence[str], counts: Sequence[str],
                   max_files_per_trigger: int | None, fold_after: int) -> DataFrame:
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(partial(batch), f"{out_dir}/batch={batch_id}")

    run_available(parquet_stream(spark, source, schema, max_files_per_trigger), handle, checkpoint)
    fold_batches(spark, out_dir, lambda parts: _summed(parts, keys, counts), fold_after)
    return _summed(read_batches(spark, out_dir), keys, counts)


def daily_rollup_stream(spark: SparkSession, source: str, schema: StructType, out_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = 1, fold_after: int = FOLD_AFTER) -> DataFrame:
    """Per UTC date: total, exact risk-level counts and flares over all rows seen."""
    counts = ["total_predictions", "high_risk_count", "moderate_risk_count", "low_risk_count", "flare_count"]
    return _rollup_stream(spark, source, schema, out_dir, checkpoint, la.daily_counts, ["date"], counts,
                          max_files_per_trigger, fold_after)


def trigger_rollup_stream(spark: SparkSession, source: str, schema: StructType, out_dir: str, checkpoint: str,
                          max_files_per_trigger: int | None = 1, fold_after: int = FOLD_AFTER) -> DataFrame:
    """Per (UTC date, stored trigger): elements, high ones and flares over all rows seen."""
    return _rollup_stream(spark, source, schema, out_dir, checkpoint, la.daily_trigger_counts, ["date", "trigger"],
                          ["count", "high_count", "flare_count"], max_files_per_trigger, fold_after)


def _user_counts(rows: DataFrame, *keys) -> DataFrame:
    return rows.groupBy("user_id", *keys).agg(
        F.count(F.lit(1)).alias("total_predictions"), F.count_if(F.col("prediction") == 1).alias("flare_count"))


def _with_rate(totals: DataFrame) -> DataFrame:
    return totals.withColumn("flare_rate", F.col("flare_count") / F.col("total_predictions"))


def user_rollup_stream(spark: SparkSession, source: str, schema: StructType, out_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = 1, fold_after: int = FOLD_AFTER) -> DataFrame:
    """Per user (byte for byte): predictions, flares and flare rate over all rows seen."""
    return _with_rate(_rollup_stream(spark, source, schema, out_dir, checkpoint, _user_counts, ["user_id"], _USER_COUNTS,
                                     max_files_per_trigger, fold_after))


def user_window_stream(spark: SparkSession, source: str, schema: StructType, out_dir: str, checkpoint: str, as_of=None,
                       days: int = DEFAULT_DAYS, max_files_per_trigger: int | None = 1, fold_after: int = FOLD_AFTER) -> DataFrame:
    """As ``user_rollup_stream``, over the rows seen that lie in the trailing window.

    The window's first day is counted from totals per instant and all later
    ones from totals per day.  Any ``as_of`` may be asked for at any time.
    """
    moments, dates = f"{out_dir}/moments", f"{out_dir}/dates"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(_user_counts(batch, "ts").sortWithinPartitions("ts"), f"{moments}/batch={batch_id}")
        write_batch_once(_user_counts(batch, utc_date("ts").alias("date")), f"{dates}/batch={batch_id}")

    run_available(parquet_stream(spark, source, schema, max_files_per_trigger), handle, checkpoint)
    fold_batches(spark, moments, lambda parts: _summed(parts, ["user_id", "ts"], _USER_COUNTS).sortWithinPartitions("ts"),
                 fold_after)
    fold_batches(spark, dates, lambda parts: _summed(parts, ["user_id", "date"], _USER_COUNTS), fold_after)

    start = window_start(as_of, days)
    next_day = datetime.combine(start.date() + timedelta(days=1), time(), timezone.utc)
    first_day = read_batches(spark, moments).filter((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(next_day)))
    later = read_batches(spark, dates).filter(F.col("date") >= F.lit(next_day.date()))
    columns = ["user_id", *_USER_COUNTS]
    return _with_rate(_summed(first_day.select(*columns).unionByName(later.select(*columns)), ["user_id"], _USER_COUNTS))
