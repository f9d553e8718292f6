"""Small daily summaries that answer questions over any range of dates.

A summary is a sketch: its size does not grow with the rows behind it, and
sketches of several days merge into one with the same error.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flarewatch.functions.time import utc_date

QUANTILE_SIZE = 1000  # rank error of about 0.3 % of the values
USER_SIZE_LOG = 15  # counts up to about 30,000 users are exact, larger ones within about 0.6 %


def feature_summaries(rows: DataFrame, features: Sequence[str], ts: str = "received_at") -> DataFrame:
    """Per UTC date and feature: number of values, smallest, largest and a quantile sketch."""
    cells = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]
    return rows.select(utc_date(ts).alias("date"), F.inline(F.array(*cells))).filter("value IS NOT NULL").groupBy("date", "feature").agg(
        F.count("*").alias("values"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.kll_sketch_agg_double("value", QUANTILE_SIZE).alias("sketch"))


def range_profile(summaries: DataFrame, ranges: Sequence[tuple[date, date]], features: Sequence[str]) -> DataFrame:
    """Extremes and quartiles of each feature over each range of dates, both ends included.

    A quartile is a value that occurs, within the rank error of the sketch.  A
    range without values has ``values`` 0 and nulls.
    """
    spark = summaries.sparkSession
    schema = "first_day date, last_day date"
    known = F.array(*(F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in ranges))
    inside = F.filter(known, lambda r: F.col("date").between(r["first_day"], r["last_day"]))
    merged = summaries.select("*", F.inline(inside)).groupBy("first_day", "last_day", "feature").agg(
        F.sum("values").alias("values"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.kll_merge_agg_double("sketch", QUANTILE_SIZE).alias("sketch"))
    quartiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias(f"q{p}") for p in (25, 50, 75)]
    wanted = spark.createDataFrame(list(ranges), schema).withColumn("feature", F.explode(F.array(*map(F.lit, features))))
    return wanted.join(merged, ["first_day", "last_day", "feature"], "left").select(
        "first_day", "last_day", "feature", F.coalesce("values", F.lit(0)).cast("bigint").alias("values"), "min", *quartiles, "max")


def user_summaries(log: DataFrame) -> DataFrame:
    """Per UTC date: a sketch of the users with at least one row."""
    return log.groupBy(utc_date("ts").alias("date")).agg(F.theta_sketch_agg("user_id", USER_SIZE_LOG).alias("users"))


def monthly_turnover(summaries: DataFrame) -> DataFrame:
    """Users who stayed, left and joined between every two months with rows, the earlier one first."""
    months = summaries.groupBy(F.trunc("date", "month").alias("month")).agg(F.theta_union_agg("users", USER_SIZE_LOG).alias("users"))
    first, later = (months.select(F.col("month").alias(f"{name}_month"), F.col("users").alias(name)) for name in ("first", "later"))

    def size(sketch):
        return F.theta_sketch_estimate(sketch).cast("bigint")

    return first.join(later, F.col("first_month") < F.col("later_month")).select(  # one row a month on either side
        "first_month", "later_month", size("first").alias("first_users"), size("later").alias("later_users"),
        size(F.theta_intersection("first", "later")).alias("stayed"), size(F.theta_difference("first", "later")).alias("left_users"),
        size(F.theta_difference("later", "first")).alias("joined_users"))
