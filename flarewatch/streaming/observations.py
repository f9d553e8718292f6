"""Streaming validation and scoring of arriving observations.

Files may arrive in any order, so no request is ever too late.  Each batch
notes the ids that it handled; later batches leave out requests with those ids.
Copies of a request share ``received_at``, so a batch looks only at notes from
its own first to its own last arrival time.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flarewatch.functions.validation import MODEL_FEATURES, is_valid
from flarewatch.operators import observations as ob
from flarewatch.operators.scoring import SCORE_COLUMNS, score_valid
from flarewatch.sources.prediction_log import append_log, log_rows
from flarewatch.streaming.common import parquet_stream, read_batches, run_available, write_batch_once

_SEEN = "obs_id long, received_at timestamp"


def new_requests(batch: DataFrame, batch_id: int, out_dir: str) -> DataFrame:
    """One row for each request of the batch that no earlier batch has handled; notes their ids."""
    spark = batch.sparkSession
    batch = batch.dropDuplicates(["obs_id"])
    first, last = batch.agg(F.min("received_at"), F.max("received_at")).first()
    seen = read_batches(spark, f"{out_dir}/seen", _SEEN, before=batch_id).filter(
        F.col("received_at").between(F.lit(first), F.lit(last)))
    fresh = batch.join(seen.select("obs_id"), "obs_id", "left_anti").select(*batch.columns).persist()
    write_batch_once(fresh.select(F.col("obs_id").cast("long").alias("obs_id"), "received_at"), f"{out_dir}/seen/batch={batch_id}")
    return fresh


def validate_stream(spark: SparkSession, source: str, schema: StructType, out_dir: str, checkpoint: str,
                    max_files_per_trigger: int | None = 1) -> tuple[DataFrame, DataFrame]:
    """Split arriving requests into valid rows and a quarantine with reasons.

    Returns the valid and quarantined rows committed so far.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = new_requests(batch, batch_id, out_dir)
        valid = batch.filter(is_valid()).select(*ob.OBSERVATION_COLUMNS)
        write_batch_once(valid, f"{out_dir}/valid/batch={batch_id}")
        write_batch_once(ob.rejected_rows(batch), f"{out_dir}/quarantine/batch={batch_id}")
        batch.unpersist()

    run_available(parquet_stream(spark, source, schema, max_files_per_trigger), handle, checkpoint)
    return read_batches(spark, f"{out_dir}/valid"), read_batches(spark, f"{out_dir}/quarantine")


def score_stream(spark: SparkSession, source: str, schema: StructType, model: PipelineModel, rules, out_dir: str,
                 checkpoint: str, log_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Score arriving requests with a model fixed for the run; results and a
    quarantine per batch, and rows with a user appended to the log."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = new_requests(batch, batch_id, out_dir)
        valid = batch.filter(is_valid()).select(*ob.OBSERVATION_COLUMNS)
        scored = score_valid(valid, model, rules).persist()
        write_batch_once(scored.select(*SCORE_COLUMNS), f"{out_dir}/scored/batch={batch_id}")
        write_batch_once(ob.rejected_rows(batch), f"{out_dir}/quarantine/batch={batch_id}")
        append_log(log_rows(scored, MODEL_FEATURES), log_dir)
        scored.unpersist()
        batch.unpersist()

    run_available(parquet_stream(spark, source, schema, max_files_per_trigger), handle, checkpoint)
    return read_batches(spark, f"{out_dir}/scored")
