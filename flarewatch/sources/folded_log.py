"""An append-only prediction log whose small files are folded while it is read and written.

Every append and every folding writes new folders, one for each UTC date of
``ts``, and then a new list of the folders that make up the log.  Readers take
the newest list, so they see each row of that moment once, whatever is
written meanwhile.  Files that a list no longer names are left for readers that
still use them; the store's own expiry rules may remove them.

Files are sorted by user and carry Bloom filters of ``user_id``, so a scan for
one user reads few row groups.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flarewatch.functions.time import utc_date
from flarewatch.sources.commits import change, newest
from flarewatch.sources.prediction_log import LOG_COLUMNS
from flarewatch.sources.tables import filesystem


class FoldedLog:
    """The log in ``folder``.

    ``full_bytes`` is the size from which a folder of one date is left alone,
    so that a busy date isn't written again for each new row; ``most`` is the number of smaller ones that a date may have.
    """

    def __init__(self, spark: SparkSession, folder: str, full_bytes: int = 4 << 30, most: int = 4, row_group_bytes: int = 16 << 20):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.full_bytes, self.most, self.row_group_bytes = full_bytes, most, row_group_bytes

    def _parts(self) -> list[dict]:
        return newest(self.spark, f"{self.folder}/lists")[1] or []

    def _write(self, rows: DataFrame) -> list[dict]:
        """Write rows by date; the folders made, with their sizes."""
        name = f"rows/{uuid.uuid4().hex}"
        rows.select(*LOG_COLUMNS, utc_date("ts").alias("date")).repartitionByRange("date", "user_id", "ts", "id").sortWithinPartitions(
            "date", "user_id", "ts", "id").write.option("parquet.bloom.filter.enabled#user_id", "true").option(
            "parquet.block.size", self.row_group_bytes).partitionBy("date").parquet(f"{self.folder}/{name}")
        fs, path = filesystem(self.spark, f"{self.folder}/{name}")
        made = [status.getPath() for status in fs.listStatus(path) if status.isDirectory()]
        return [{"date": p.getName().removeprefix("date="), "path": f"{name}/{p.getName()}", "bytes": fs.getContentSummary(p).getLength()} for p in made]

    def _read(self, parts: list[dict]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], "id long, ts timestamp, user_id string, prediction int, probability double, "
                                                  "confidence double, risk_level string, triggers string, features string")
        return self.spark.read.parquet(*(f"{self.folder}/{part['path']}" for part in parts)).select(*LOG_COLUMNS)

    def append(self, rows: DataFrame) -> None:
        """Add rows; readers see all of them from one moment on."""
        added = self._write(rows)
        if added:
            change(self.spark, f"{self.folder}/lists", lambda parts: (parts or []) + added)

    def read(self, first: date | None = None, last: date | None = None) -> DataFrame:
        """The log as it is now, or its rows from the UTC dates ``first`` to ``last``; other dates are not even listed."""
        return self._read([part for part in self._parts() if (first is None or part["date"] >= first.isoformat())
                           and (last is None or part["date"] <= last.isoformat())])

    def fold(self) -> int:
        """Write the small folders of each date that has more than ``most`` of them as one; returns how many were replaced.

        Rows appended meanwhile stay.  A folding that dies leaves the log as
        it was, and of two at the same time the later one changes nothing.
        """
        small: dict[str, list[dict]] = {}
        for part in self._parts():
            if part["bytes"] < self.full_bytes:
                small.setdefault(part["date"], []).append(part)
        old = [part for parts in small.values() if len(parts) > self.most for part in parts]
        if not old:
            return 0
        new = self._write(self._read(old))
        gone = {part["path"] for part in old}

        def switched(parts):
            return [part for part in parts if part["path"] not in gone] + new if gone <= {part["path"] for part in parts} else None

        return len(old) if change(self.spark, f"{self.folder}/lists", switched) is not None else 0
