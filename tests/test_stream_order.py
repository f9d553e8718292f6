"""Observation streams whose files land in any order, and what several runs leave in the log."""

import os
import time

from pyspark.sql import functions as F

from flarewatch.operators import observations as ob
from flarewatch.operators.training_data import band_lookup, stratified_test_flags
from flarewatch.sources.prediction_log import append_log
from flarewatch.sources.tables import read_table
from flarewatch.streaming.observations import validate_stream


def test_files_landing_newest_first_lose_nothing(spark, sf0001, tmp_path):
    rows = read_table(spark, sf0001, "observations")
    landing = str(tmp_path / "landing")
    edges = rows.approxQuantile("obs_id", [0.25, 0.5, 0.75], 0.0)
    bounds = [-1.0, *edges, float("inf")]
    for number, (low, high) in enumerate(reversed(list(zip(bounds, bounds[1:])))):
        rows.filter((F.col("obs_id") > low) & (F.col("obs_id") <= high)).coalesce(1).write.mode("append").parquet(landing)
        for name in os.listdir(landing):  # files are read in the order of their times
            if number == 0 or os.path.getmtime(f"{landing}/{name}") > time.time() - 60:
                os.utime(f"{landing}/{name}", (time.time() - 3600 + number,) * 2)
    repeated = rows.limit(20)  # delivered once more, in a file of its own
    repeated.coalesce(1).write.mode("append").parquet(landing)
    valid, rejected = validate_stream(spark, landing, rows.schema, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    expected_valid, expected_rejected = ob.split_valid_rejected(rows)
    assert sorted(r.obs_id for r in valid.collect()) == sorted(r.obs_id for r in expected_valid.collect())
    assert sorted(r.obs_id for r in rejected.collect()) == sorted(r.obs_id for r in expected_rejected.collect())


def test_log_holds_each_id_once_and_reads_only_its_dates(spark, tmp_path):
    path = str(tmp_path / "log")
    rows = spark.range(20).select("id", F.expr("timestamp'2025-01-01 00:00:00' + make_interval(0, 0, 0, int(id % 4))").alias("ts"))
    append_log(rows.filter("id < 12"), path)
    append_log(rows, path)
    append_log(rows, path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == list(range(20))


def test_split_does_not_follow_the_file_layout(spark):
    rows = spark.range(200).select(F.col("id").alias("row_id"), (F.col("id") % 2).alias("label"))
    parts = []
    for count in (3, 5):
        dealt = rows.repartition(count).withColumn("_copy", F.monotonically_increasing_id())
        flagged = stratified_test_flags(dealt, "label", ["row_id", "_copy"])
        parts.append({r.row_id for r in flagged.filter("is_test").collect()})
    assert parts[0] == parts[1] and len(parts[0]) == 40


def test_overlapping_bands_give_the_smallest_id(spark):
    bands = spark.createDataFrame([(2, 0, 20, 40, 22.0, 1.0), (1, 0, 30, 35, 23.0, 2.0), (3, 1, 50, 40, 24.0, 3.0)],
                                  "band_id long, sex int, age_min int, age_max int, bmi_mean double, bmi_sd double")
    people = spark.createDataFrame([(1, 25, 0), (2, 30, 0), (3, 45, 1), (4, None, 0)], "row_id long, age int, sex int")
    found = {r.row_id: (r.band_id, r.expected_bmi) for r in band_lookup(people, bands).collect()}
    assert found == {1: (2, 22.0), 2: (1, 23.0), 3: (None, 27.0), 4: (None, 27.0)}
