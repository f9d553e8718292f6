"""Time helpers: trailing windows and UTC calendar dates.

All windows take an explicit ``as_of`` instant so that results are
repeatable; nothing reads the wall clock.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)
DEFAULT_DAYS = 30

MICROS_PER_DAY = 86_400_000_000


def as_utc(moment: datetime | str | None) -> datetime:
    """Normalise an instant to an aware UTC datetime (naive means UTC)."""
    if moment is None:
        return DEFAULT_AS_OF
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def window_start(as_of: datetime | str | None = None, days: int = DEFAULT_DAYS) -> datetime:
    """Inclusive lower bound of a trailing window of ``days`` whole days."""
    return as_utc(as_of) - timedelta(days=days)


def in_trailing_window(ts: str | Column, as_of=None, days: int = DEFAULT_DAYS) -> Column:
    """``ts >= as_of - days``; inclusive to the microsecond, no upper bound.

    The bound is a literal so Parquet scans receive it as a pushed filter.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return col >= F.lit(window_start(as_of, days))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))


def whole_days_between(start: str | Column, end: datetime) -> Column:
    """Complete 24-hour periods from ``start`` to the literal ``end`` (floored)."""
    col = F.col(start) if isinstance(start, str) else start
    end_micros = int(as_utc(end).timestamp()) * 1_000_000 + as_utc(end).microsecond
    diff = F.lit(end_micros) - F.unix_micros(col)
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("bigint")
