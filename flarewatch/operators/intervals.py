"""Lookup of values in closed intervals, by equality joins alone.

All bounds are sorted, so that each interval becomes a range of whole numbers
and each value one number.  A range is then cut into blocks whose lengths are
powers of two, at most two of each length, and a value lies in one block of each
length.  Intervals and values meet where they share a block, however long or
many the intervals are, and no value is compared with an interval that does not hold it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flarewatch.operators.ordering import running_total_before
from flarewatch.sources.tables import checkpointed


def _blocks(first: Column, last: Column) -> Column:
    """``(size, block)`` of the blocks that make up the whole numbers from ``first`` to ``last``; size is an exponent of 2."""
    def of_size(size: Column) -> Column:
        length = F.pow(F.lit(2.0), size).cast("bigint")
        low = F.floor((first + length - 1) / length).cast("bigint")
        high = F.floor((last + 1) / length).cast("bigint")
        both = F.array(F.when((low < high) & (low % 2 == 1), low), F.when((low < high) & (high % 2 == 1), high - 1))
        return F.transform(F.array_compact(both), lambda block: F.struct(size.alias("size"), block.alias("block")))

    sizes = F.sequence(F.lit(0), F.ceil(F.log2((last + 2).cast("double"))).cast("int"))
    return F.flatten(F.transform(sizes, of_size))


def first_interval(values: DataFrame, intervals: DataFrame, groups: Sequence[str], value: str, low: str, high: str,
                   found: str) -> DataFrame:
    """Each distinct ``(groups, value)`` that an interval of its group holds, with the smallest ``found`` of these intervals.

    ``low <= value <= high``, compared as doubles.  Null groups, values and bounds match nothing,
    and an interval whose bounds are the wrong way round holds nothing.  ``found`` may be a struct.
    """
    keys = list(groups)
    wanted = values.select(*keys, F.col(value).cast("double").alias("_at")).dropna().distinct()
    held = intervals.select(*keys, F.col(low).cast("double").alias("_low"), F.col(high).cast("double").alias("_high"), found)
    held = held.dropna(subset=[*keys, "_low", "_high"]).filter("_low <= _high")
    # At one place, lower bounds come before values and upper bounds after them.
    ends = held.select(*keys, F.inline(F.array(
        F.struct(F.col("_low").alias("_at"), F.lit(0).alias("_kind")), F.struct(F.col("_high").alias("_at"), F.lit(2).alias("_kind")))))
    events = ends.distinct().withColumn("_bound", F.lit(1)).unionByName(
        wanted.withColumns({"_kind": F.lit(1), "_bound": F.lit(0)}))
    ranked = checkpointed(running_total_before(events, keys, ["_at", "_kind"], "_bound", "_rank").drop("_bound"))

    def rank(kind: int, at: str, name: str) -> DataFrame:
        return ranked.filter(F.col("_kind") == kind).select(*keys, F.col("_at").alias(at), F.col("_rank").cast("bigint").alias(name))

    ranges = held.join(rank(0, "_low", "_first"), [*keys, "_low"]).join(rank(2, "_high", "_last"), [*keys, "_high"])
    blocks = ranges.select(*keys, found, F.inline(_blocks(F.col("_first") + 1, F.col("_last"))))
    best = blocks.groupBy(*keys, "size", "block").agg(F.min(found).alias(found))
    # Values between the same two bounds share their answer, so the search grows with the intervals, not with the values.
    places = rank(1, "_at", "_place")
    sizes = best.agg(F.max("size").alias("_most"))  # one row
    searched = places.select(*keys, "_place").distinct().crossJoin(F.broadcast(sizes)).filter("_most IS NOT NULL").select(
        *keys, "_place", F.explode(F.sequence(F.lit(0), "_most")).alias("size"))
    searched = searched.withColumn("block", F.expr("shiftright(_place, size)"))
    answers = searched.join(best, [*keys, "size", "block"]).groupBy(*keys, "_place").agg(F.min(found).alias(found))
    return places.join(answers, [*keys, "_place"]).select(*keys, F.col("_at").alias(value), found)
