"""Numbered versions of a small document, agreed on by writers that don't know of each other.

A folder holds one JSON file per version.  A writer reads the newest version,
prepares the next one and tries to create its file; only one writer can, and
the others start again from what it wrote, so no change is lost.  Readers see a version whole
or not at all.  This rests on a rename that never replaces a file, which HDFS
and stores with such a rename give; in local folders a hard link takes its place.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from flarewatch.sources.tables import filesystem, latest_version, write_version

_DIGITS = 12


def _create(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with all of its text; False when it is there already."""
    fs, target = filesystem(spark, path)
    _, draft = filesystem(spark, f"{path}.{uuid.uuid4().hex}.draft")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.getUri().getScheme() == "file":  # where a rename may replace a file that another writer has just made
        made = None
        try:
            os.link(draft.toUri().getPath(), target.toUri().getPath())
            made = True
        except FileExistsError:
            made = False
        except OSError:  # a mounted store without links; it is renamed below
            pass
        if made is not None:
            fs.delete(draft, False)  # made above
            return made
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri() if target.toUri().getScheme() else fs.getUri(),
                                                                spark.sparkContext._jsc.hadoopConfiguration())
    try:
        files.rename(draft, target, gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
    except Py4JJavaError:
        fs.delete(draft, False)  # made above
        if fs.exists(target):
            return False
        raise
    return True


def newest(spark: SparkSession, folder: str) -> tuple[int, Any]:
    """Number and document of the newest version; 0 and None before the first one."""
    fs, path = filesystem(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    numbers = [int(name[:-5]) for name in names if name.endswith(".json")]
    if not numbers:
        return 0, None
    number = max(numbers)
    return number, json.loads(spark.read.text(f"{folder}/{number:0{_DIGITS}}.json", wholetext=True).first()[0])


def change(spark: SparkSession, folder: str, make: Callable[[Any], Any]) -> Any:
    """Write ``make(newest document)`` as the next version and return it.

    When another writer was faster, ``make`` is called again with what that one
    wrote.  When it returns None, nothing is written.
    """
    while True:
        number, document = newest(spark, folder)
        document = make(document)
        if document is None or _create(spark, f"{folder}/{number + 1:0{_DIGITS}}.json", json.dumps(document)):
            return document


def update_table(spark: SparkSession, base: str, make: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
    """Store ``make(newest table)`` as the newest version under ``base`` and return it.

    Of two updates at the same time, the later one is made again from the
    table that the other one wrote.  ``make`` gets None when there is no table yet.
    """
    def attempt(found: dict | None) -> dict:
        path = found["table"] if found else latest_version(spark, base)
        return {"table": write_version(make(spark.read.parquet(path) if path else None), base)}

    return spark.read.parquet(change(spark, f"{base}/versions", attempt)["table"])
