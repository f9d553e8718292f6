"""Generic column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip(x: Column, lo: float, hi: float) -> Column:
    """``x`` limited to the closed range [lo, hi]; null stays null."""
    # greatest/least skip nulls, so a null input is passed through explicitly.
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def preview(df, order: list[str], n: int = 10):
    """The first ``n`` rows in a stated order, so a preview is repeatable."""
    return df.orderBy(*order).limit(n)
