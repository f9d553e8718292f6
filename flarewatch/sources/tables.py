"""Access to the tables of a data folder and to the job's work folder."""

from __future__ import annotations

import hashlib
import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Tables this library reads, each stored as ``<data_dir>/<name>.parquet``.
TABLES = (
    "prediction_log",
    "observations",
    "training_rows",
    "holdout_scores",
    "model_runs",
    "daily_summary",
    "trigger_rules",
    "feature_catalog",
    "bmi_bands",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def filesystem(spark: SparkSession, path: str):
    """Hadoop FileSystem and Path for ``path`` (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p))


def work_dir(spark: SparkSession) -> str:
    """Shared folder for job outputs: the session's checkpoint directory.

    On a cluster this is the shared location named by ``spark.checkpoint.dir``
    (or ``SparkContext.setCheckpointDir``); jobs never fall back to a
    machine-local temporary folder.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) first"
        )
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-reused folder for one run of ``job`` under the work folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_dir(spark)}/flarewatch/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession, kind: str, source: str) -> str:
    """Stable folder for outputs of ``kind`` derived from the input ``source``
    (model versions, history rows, log appends), under the work folder."""
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/flarewatch/{kind}/{digest}"


def write_version(df: DataFrame, base: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version folder under ``base`` and return its path.

    A version is never written over the one it was computed from, so readers
    of the old version are never disturbed (Parquet has no MERGE).
    """
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{base}/v={stamp}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_version(spark: SparkSession, base: str) -> str | None:
    """Newest complete folder that ``write_version`` made under ``base``, or None."""
    fs, p = filesystem(spark, base)
    found = [s.getPath() for s in fs.listStatus(p)] if fs.exists(p) else []
    names = sorted((f.toString() for f in found if f.getName().startswith("v=")), reverse=True)
    return next((name for name in names if path_exists(spark, f"{name}/_SUCCESS")), None)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
