"""Order-dependent work without a single-partition window.

A window without ``PARTITION BY`` (or partitioned by a key that may hold a
third of the rows) funnels everything into one task.  The helpers here sort
with a range partitioner instead, number or sum rows inside each range
partition, and add per-partition offsets taken from a table whose size is
bounded by the number of partitions.

The range-partitioned rows are materialised once with a reliable checkpoint
before they are read twice (for the per-partition totals and for the rows
themselves): range bounds come from sampling, and two executions of the same
exchange may sample differently, which would misalign the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flarewatch.sources.tables import checkpointed

_LOCAL_BITS = 33  # monotonically_increasing_id: partition id << 33 | row index


def _range_sorted(df: DataFrame, keys: Sequence[Column | str], num_partitions: int | None) -> DataFrame:
    """Range-partition by ``keys``.  Without an explicit count the session's
    shuffle partitions apply and adaptive execution may merge small ones
    (order is kept: only neighbouring ranges are merged)."""
    if num_partitions:
        return df.repartitionByRange(num_partitions, *keys)
    return df.repartitionByRange(*keys)


def with_positions(df: DataFrame, order: Sequence[Column | str], position_col: str = "position",
                   num_partitions: int | None = None) -> DataFrame:
    """Add 1-based global positions in the given total order.

    Rows are range-partitioned and sorted; the row index inside a partition
    comes from ``monotonically_increasing_id`` and the partition's offset from
    the row counts of the partitions before it.
    """
    tagged = (
        _range_sorted(df, order, num_partitions)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    tagged = checkpointed(tagged)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # offsets has one row per partition: a proven bound for the broadcast.
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(position_col, (F.col("_off") + F.col("_local") + 1).cast("bigint"))
        .drop("_mid", "_pid", "_local", "_off")
    )


def running_total_before(df: DataFrame, groups: Sequence[str], order: Sequence[str], value: str,
                         out_col: str, num_partitions: int | None = None) -> DataFrame:
    """Add, per row, the sum of ``value`` over earlier rows of its group.

    ``order`` must be unique within a group (aggregate ties first).  The sort
    is range-partitioned; each (partition, group) slice is summed locally and
    offset by the totals of the same group in earlier partitions.
    """
    keys = list(groups) + list(order)
    parted = checkpointed(_range_sorted(df, keys, num_partitions).withColumn("_pid", F.spark_partition_id()))
    local_w = Window.partitionBy("_pid", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = parted.withColumn("_local", F.coalesce(F.sum(value).over(local_w), F.lit(0)))
    totals = parted.groupBy("_pid", *groups).agg(F.sum(value).alias("_t"))
    off_w = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *groups, F.coalesce(F.sum("_t").over(off_w), F.lit(0)).alias("_off"))
    return (
        local.join(offsets, ["_pid", *groups])
        .withColumn(out_col, F.col("_off") + F.col("_local"))
        .drop("_pid", "_local", "_off")
    )


# Relative rank error of the quantile sketch that brackets an exact quantile is 1 / accuracy.
_SKETCH_ACCURACY = 10_000


def exact_quantiles(long_df: DataFrame, group: str, value: str, probs: Sequence[float],
                    num_partitions: int | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation, per group, without sorting all values.

    For ``n`` non-null values, quantile ``p`` sits at 0-based rank
    ``h = p (n - 1)`` of the sorted values; the result interpolates between
    the values at ranks ``floor(h)`` and ``ceil(h)``.  A sketch brackets each
    quantile, a second pass counts the values below and inside the bracket, and
    only those inside are sorted.  Should a bracket miss the wanted ranks, it
    is opened to all values, so the result does not rest on the sketch.
    Returns one row per group with a column ``q<index>`` per probability.
    """
    cells = long_df.select(F.col(group).alias("_g"), F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    slack = 2 / _SKETCH_ACCURACY
    ends = [end for p in probs for end in (max(0.0, p - slack), min(1.0, p + slack))]
    sketched = cells.groupBy("_g").agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", ends, _SKETCH_ACCURACY).alias("_e"))
    # groups x probabilities rows here and in ``wanted``: a proven bound for the broadcasts.
    brackets = checkpointed(sketched.select("_g", F.inline(F.array(*[
        F.struct(F.lit(i).alias("_i"), (F.lit(float(p)) * (F.col("_n") - 1)).alias("_h"), F.col("_e")[2 * i].alias("_from"),
                 F.col("_e")[2 * i + 1].alias("_to")) for i, p in enumerate(probs)]))))
    counts = cells.join(F.broadcast(brackets), "_g").groupBy("_g", "_i", "_h", "_from", "_to").agg(
        F.count_if(F.col("_v") < F.col("_from")).alias("_below"), F.count_if(F.col("_v") <= F.col("_to")).alias("_upto"))
    holds = (F.col("_below") <= F.floor("_h")) & (F.ceil("_h") < F.col("_upto"))
    wanted = checkpointed(counts.select(
        "_g", "_i", "_h", F.when(holds, F.col("_from")).alias("_from"), F.when(holds, F.col("_to")).alias("_to"),
        F.when(holds, F.col("_below")).otherwise(0).alias("_below")))

    inside = F.col("_from").isNull() | F.col("_v").between(F.col("_from"), F.col("_to"))
    counted = cells.join(F.broadcast(wanted), "_g").filter(inside).groupBy("_g", "_i", "_h", "_below", "_v").agg(
        F.count(F.lit(1)).alias("_c"))
    ranged = running_total_before(counted, ["_g", "_i"], ["_v"], "_c", "_before", num_partitions)
    first = F.col("_below") + F.col("_before")

    def value_at(rank):
        return F.max(F.when((first <= rank) & (rank < first + F.col("_c")), F.col("_v")))

    found = ranged.groupBy("_g", "_i", "_h").agg(value_at(F.floor("_h")).alias("_lo"), value_at(F.ceil("_h")).alias("_hi"))
    exact = F.col("_lo") + (F.col("_hi") - F.col("_lo")) * (F.col("_h") - F.floor("_h"))
    return found.groupBy("_g").agg(
        *[F.max(F.when(F.col("_i") == i, exact)).alias(f"q{i}") for i in range(len(probs))]).withColumnRenamed("_g", group)
