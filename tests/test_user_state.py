"""Streams with a state per user: equal to batch jobs whatever the order of arrival and however often they stop."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F
from flarewatch.plans import reference_sql
from flarewatch.plans.log_analytics import user_recent_predictions
from flarewatch.plans.streams import stream_flare_sessions, stream_user_recent
from flarewatch.sources.tables import new_run_dir, read_table
from flarewatch.streaming.user_state import flare_session_stream, joined_sessions, recent_stream
from tests.frames import assert_same


def rows_of(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_flare_sessions_equal_sql(spark, sf0001):
    assert_same(stream_flare_sessions(spark, sf0001), sf0001, reference_sql("stream_flare_sessions"))


def test_a_late_flare_joins_sessions(spark):
    start = datetime(2025, 3, 1)
    flares = [("a", start + timedelta(days=day), 1, day / 100) for day in (0, 12, 6, 19)]
    landing, checkpoint = new_run_dir(spark, "landing"), new_run_dir(spark, "sessions-test")
    schema = "user_id string, ts timestamp, prediction int, probability double"
    sizes = []
    for row in flares:
        spark.createDataFrame([row, ("b", row[1], 0, 0.1)], schema).coalesce(1).write.mode("append").parquet(landing)
        found = flare_session_stream(spark, landing, spark.read.parquet(landing).schema, checkpoint).collect()
        sizes.append(sorted(r.flares for r in found))
    assert sizes == [[1], [1, 1], [3], [1, 3]]  # exactly seven days apart is a session of its own


def test_joined_sessions_do_not_depend_on_parts():
    flares = [(t, t, 1, t / 100) for t in (0, 3, 4, 9, 20, 22, 40)]
    whole = joined_sessions(flares, 6)
    assert whole == [(0, 9, 4, 0.09), (20, 22, 2, 0.22), (40, 40, 1, 0.4)]
    assert joined_sessions(joined_sessions(flares[::2], 6) + joined_sessions(flares[1::2], 6), 6) == whole


def test_many_flares_of_a_user_leave_one_part_a_week(spark):
    landing, checkpoint = new_run_dir(spark, "landing"), new_run_dir(spark, "sessions-test")
    start = datetime(2025, 3, 1)
    rows = spark.range(3000).select(  # a flare every ten minutes, for about three weeks
        F.lit("a").alias("user_id"), (F.lit(start) + F.make_dt_interval(mins=F.col("id").cast("int") * 10)).alias("ts"),
        F.lit(1).alias("prediction"), F.lit(0.9).alias("probability"))
    rows.write.parquet(landing)
    found, = flare_session_stream(spark, landing, rows.schema, checkpoint, max_files_per_trigger=None).collect()
    assert (found.flares, found.session_start, found.session_end) == (3000, start, start + timedelta(minutes=29990))
    assert spark.read.parquet(f"{checkpoint}/kept/batch=0").count() <= 4


def test_latest_rows_of_many_files_are_found_in_one_batch(spark, sf0001):
    folder = new_run_dir(spark, "many-files")
    read_table(spark, sf0001, "prediction_log").repartition(5).write.parquet(f"{folder}/prediction_log.parquet")
    read_table(spark, sf0001, "trigger_rules").write.parquet(f"{folder}/trigger_rules.parquet")
    found = stream_user_recent(spark, folder, f"{folder}/run")
    assert rows_of(found) == rows_of(user_recent_predictions(spark, sf0001))
    assert spark.read.parquet(f"{folder}/run/checkpoint/kept").select("batch").distinct().count() == 1
