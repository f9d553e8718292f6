"""The prediction log as written by scoring jobs: JSON text columns,
append-only, partitioned by the UTC date of ``ts``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flarewatch.functions.time import utc_date
from flarewatch.sources.tables import path_exists

LOG_COLUMNS = ["id", "ts", "user_id", "prediction", "probability", "confidence", "risk_level", "triggers", "features"]


def log_rows(scored: DataFrame, features: Sequence[str], id_col: str = "obs_id", ts_col: str = "received_at") -> DataFrame:
    """Scored rows in log layout: triggers and features as JSON text,
    probability and confidence unrounded; only rows with a user."""
    feats: Column = F.struct(*[F.col(f) for f in features])
    return scored.filter(F.col("user_id").isNotNull()).select(
        F.col(id_col).alias("id"),
        F.col(ts_col).alias("ts"),
        "user_id",
        "prediction",
        "probability",
        "confidence",
        "risk_level",
        F.to_json("triggers").alias("triggers"),
        F.to_json(feats).alias("features"),
    )


def by_date(rows: DataFrame, key: str = "id") -> DataFrame:
    """Add ``date`` (UTC date of ts) and range-partition on (date, key).

    Each task then writes few date folders, and a busy day is spread over
    several tasks instead of one (hash partitioning on the date alone would
    put a whole day in one task).
    """
    return rows.withColumn("date", utc_date("ts")).repartitionByRange("date", key)


def append_log(rows: DataFrame, path: str) -> None:
    """Append to the log, one folder per UTC date (partition pruning on ``date``).

    Rows whose id is already logged are left out, so re-running a scoring
    job does not log a request twice.  Copies of a request have the same date,
    so only the logged dates from the first to the last of ``rows`` are read.
    """
    spark = rows.sparkSession
    dated = rows.withColumn("date", utc_date("ts"))
    if path_exists(spark, path):
        first, last = dated.agg(F.min("date"), F.max("date")).first()
        logged = spark.read.parquet(path).select("id", "date").filter(F.col("date").between(F.lit(first), F.lit(last)))
        dated = dated.join(logged, ["id", "date"], "left_anti")
    dated.repartitionByRange("date", "id").write.mode("append").partitionBy("date").parquet(path)
