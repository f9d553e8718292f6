"""The folded log: every row once, whatever is read, written or broken off meanwhile."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from flarewatch.sources import commits
from flarewatch.sources.folded_log import FoldedLog
from flarewatch.sources.tables import new_run_dir, read_table


@pytest.fixture(scope="module")
def rows(spark, sf0001):
    return read_table(spark, sf0001, "prediction_log").filter("ts >= '2025-12-10'").cache()


def same(log, expected):
    return Counter(map(tuple, log.collect())) == Counter(map(tuple, expected.collect()))


def test_rows_stay_while_the_log_is_folded(spark, rows, monkeypatch):
    log = FoldedLog(spark, new_run_dir(spark, "folded-log-test"), most=2)
    assert log.read().count() == log.fold() == 0
    parts = [rows.filter(F.col("id") % 5 == i) for i in range(5)]
    for part in parts[:4]:
        log.append(part)
    before = log.read()
    four = rows.filter("id % 5 != 4")

    write = log._write

    def append_meanwhile(folded):
        found = write(folded)
        monkeypatch.setattr(log, "_write", write)
        log.append(parts[4])
        return found

    monkeypatch.setattr(log, "_write", append_meanwhile)
    assert log.fold() > 0
    assert same(before, four)  # a reader that started before the folding
    assert same(log.read(), rows)
    assert max(Counter(part["date"] for part in log._parts()).values()) <= 3
    log.fold()
    assert same(log.read(), rows)


def test_files_stay_bounded_over_many_appends(spark, rows):
    log = FoldedLog(spark, new_run_dir(spark, "folded-log-test"), most=3)
    day = rows.orderBy("ts").limit(1)
    for _ in range(15):
        log.append(day)
        log.fold()
        assert len(log._parts()) <= 4
    assert log.read().count() == 15


def test_broken_and_double_folding(spark, rows, monkeypatch):
    log = FoldedLog(spark, new_run_dir(spark, "folded-log-test"), most=1)
    for i in range(2):
        log.append(rows.filter(F.col("id") % 2 == i))

    def dies(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as broken:
        broken.setattr("flarewatch.sources.folded_log.change", dies)
        with pytest.raises(RuntimeError):
            log.fold()
    assert same(log.read(), rows)
    write = log._write

    def fold_meanwhile(folded):
        monkeypatch.setattr(log, "_write", write)
        assert log.fold() > 0
        return write(folded)

    monkeypatch.setattr(log, "_write", fold_meanwhile)
    assert log.fold() == 0
    assert same(log.read(), rows)


def rows_scanned(frame) -> int:
    """Rows that the scan of a collected frame handed on."""
    plan = frame._jdf.queryExecution().executedPlan()
    frame._jdf.collectToPython()
    leaves = plan.collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_no_change_is_lost(spark):
    folder = new_run_dir(spark, "commits-test")
    calls = []

    def add_late(document):
        calls.append(document)
        if len(calls) == 1:  # another writer is faster
            commits.change(spark, folder, lambda d: (d or []) + ["other"])
        return (document or []) + ["mine"]

    assert commits.change(spark, folder, add_late) == ["other", "mine"]
    assert commits.newest(spark, folder) == (2, ["other", "mine"])
    assert commits.change(spark, folder, lambda d: None) is None


def test_updates_of_a_table_at_the_same_time_all_last(spark):
    base, calls = new_run_dir(spark, "table-test"), []

    def adding(value, meanwhile=None):
        def make(before):
            calls.append(value)
            if meanwhile and calls.count(value) == 1:
                commits.update_table(spark, base, meanwhile)
            row = spark.createDataFrame([(value,)], "value string")
            return row if before is None else before.union(row)

        return make

    found = commits.update_table(spark, base, adding("slow", adding("fast")))
    assert sorted(r.value for r in found.collect()) == ["fast", "slow"]
    assert calls == ["slow", "fast", "slow"]
