"""Scores turned into probabilities by isotonic regression.

The calibrated probability never falls as the score rises, and no other such
function is closer to the labels.  Neighbouring scores whose flare rates do not
rise are pooled, and pooling the pools of neighbouring ranges gives the same
result as pooling all scores at once.  So every range of scores is pooled in its
own task, and only the pools left over meet in one task for each model.  Their rates
rise from pool to pool, which takes ever larger pools: n rows leave about n^(2/3) at most.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flarewatch.operators.intervals import first_interval

POOL = ["score_min", "score_max", "rows", "flares"]


def pool(blocks: Iterable[tuple[float, float, int, int]]) -> list[tuple[float, float, int, int]]:
    """Merge neighbours of ``(lowest score, highest score, rows, flares)`` until flare rates rise, compared as fractions."""
    pools: list[tuple[float, float, int, int]] = []
    for low, high, rows, flares in blocks:
        while pools and pools[-1][3] * rows >= flares * pools[-1][2]:
            low, _, more_rows, more_flares = pools.pop()
            rows, flares = rows + more_rows, flares + more_flares
        pools.append((low, high, rows, flares))
    return pools


def calibration(df: DataFrame, groups: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """Ranges of scores with their calibrated probability, for each of ``groups``.

    Returns ``groups, score_min, score_max, rows, flares, calibrated``.  Rows
    without a score (null or NaN) or a label are left out.
    """
    keys = list(groups)
    value = F.col(score).cast("double")
    known = df.filter(value.isNotNull() & ~F.isnan(value) & F.col(label).isNotNull())
    per_score = known.groupBy(*keys, value.alias("score_min")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("flares"))
    ordered = per_score.select(*keys, "score_min", F.col("score_min").alias("score_max"), "rows", "flares").repartitionByRange(
        *keys, "score_min").sortWithinPartitions(*keys, "score_min")
    schema = T.StructType([*[df.schema[k] for k in keys], *[ordered.schema[c] for c in POOL]])

    def pooled(part: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame(pool(zip(*[part[c].tolist() for c in POOL])), columns=POOL)
        for at, key in enumerate(keys):
            found.insert(at, key, part[key].iloc[0])
        return found

    def pool_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:  # a range may come in several batches, whose pools meet later
            for _, part in batch.groupby(keys, sort=False, dropna=False):
                yield pooled(part)

    ranges = ordered.mapInPandas(pool_ranges, schema)
    final = ranges.groupBy(*keys).applyInPandas(lambda part: pooled(part.sort_values("score_min")), schema)
    return final.withColumn("calibrated", F.col("flares") / F.col("rows"))


def calibrated_probability(scores: DataFrame, table: DataFrame, groups: Sequence[str], score: str = "score") -> DataFrame:
    """``scores`` with the ``calibrated`` probability that a stored ``calibration`` gives them.

    A score between two ranges takes the value of the lower one, a score below all ranges that of the lowest.
    It is null for a null or NaN score and for a group without a calibration.
    """
    keys = list(groups)
    value = F.when(~F.isnan(F.col(score).cast("double")), F.col(score).cast("double"))
    lowest = table.groupBy(*keys).agg(F.min("calibrated").alias("_lowest"))
    # Of the ranges that begin at or below a score, the highest has the largest value.
    begun = table.select(*keys, F.col("score_min").alias("_low"), F.lit(float("inf")).alias("_high"), (-F.col("calibrated")).alias("_c"))
    at = scores.withColumn("_score", value)
    found = first_interval(at, begun, keys, "_score", "_low", "_high", "_c")
    return at.join(found, [*keys, "_score"], "left").join(lowest, keys, "left").select(
        *[at[c] for c in scores.columns],
        F.when(F.col("_score").isNotNull(), F.coalesce(-F.col("_c"), "_lowest")).alias("calibrated"))
