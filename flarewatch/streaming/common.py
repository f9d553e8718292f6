"""Shared pieces of the streaming jobs: source paths, idempotent batch writes,
and running a query until the available input is consumed."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flarewatch.sources.tables import filesystem

# Batches after which the partial results of a stream are folded into one snapshot.
FOLD_AFTER = 100
# Bytes of files that one batch takes at most when their number is not limited; a batch has at least one file.
BATCH_BYTES = 1 << 30


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file
    as a glob that matches only that file."""
    fs, p = filesystem(spark, path)
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def parquet_stream(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = 1) -> DataFrame:
    """The files of ``source`` as a stream.

    A batch costs seconds however small it is, so a backlog of many files is
    better taken by size: ``None`` reads up to ``BATCH_BYTES`` at a time.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    return spark.readStream.schema(schema).option(*limit).parquet(stream_path(spark, source))


def _committed_attempt(spark: SparkSession, batch_dir: str) -> str | None:
    """The first committed attempt folder of one batch, if any."""
    fs, p = filesystem(spark, batch_dir)
    if not fs.exists(p):
        return None
    attempts = sorted(
        st.getPath().toString() for st in fs.listStatus(p)
        if st.isDirectory() and st.getPath().getName().startswith("attempt=")
    )
    for a in attempts:
        afs, ap = filesystem(spark, f"{a}/_SUCCESS")
        if afs.exists(ap):
            return a
    return None


def write_batch_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's output unless that batch was already committed.

    A replayed batch carries the same input (the checkpoint's offset log), so
    a committed attempt is kept.  Each write goes to a fresh attempt folder;
    an attempt cut short by a failure has no ``_SUCCESS`` and is never read,
    so nothing has to be deleted.
    """
    if _committed_attempt(df.sparkSession, path) is not None:
        return
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/attempt={uuid.uuid4().hex}")


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now through ``handle`` and stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _numbers(spark: SparkSession, path: str, kind: str) -> list[int]:
    """Numbers of the folders ``<kind>=<number>`` under ``path``, in order."""
    fs, p = filesystem(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(int(name.split("=")[1]) for name in names if name.startswith(f"{kind}="))


def _committed(spark: SparkSession, path: str, before: int | None = None) -> tuple[list[str], list[int]]:
    """Folders that together hold every committed batch, and the numbers of the batches in no snapshot."""
    folders, last = [], -1
    for number in reversed(_numbers(spark, path, "through")):
        snapshot = _committed_attempt(spark, f"{path}/through={number}")
        if snapshot:
            folders, last = [snapshot], number
            break
    later = [n for n in _numbers(spark, path, "batch") if n > last and (before is None or n < before)]
    found = {n: attempt for n in later if (attempt := _committed_attempt(spark, f"{path}/batch={n}"))}
    return folders + list(found.values()), list(found)


def read_batches(spark: SparkSession, path: str, schema: StructType | str | None = None,
                 before: int | None = None) -> DataFrame:
    """The committed attempt of every batch folder under ``path``, or of those ``before`` a batch.

    Batches that a snapshot holds are read from it.
    """
    chosen, _ = _committed(spark, path, before)
    if not chosen:
        if schema is None:
            raise FileNotFoundError(f"no committed batches under {path}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*chosen)


def fold_batches(spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame], after: int = FOLD_AFTER) -> None:
    """Write a snapshot of all batches under ``path`` once ``after`` of them are in none.

    ``combine`` merges partial results into fewer rows of the same meaning.
    Call it between runs of the stream, when no batch is half done.
    """
    folders, numbers = _committed(spark, path)
    if numbers and len(numbers) >= after:
        write_batch_once(combine(spark.read.parquet(*folders)), f"{path}/through={numbers[-1]}")
