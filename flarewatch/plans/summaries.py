"""Jobs that store one small summary per date and answer from these alone."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flarewatch.functions.validation import MODEL_FEATURES
from flarewatch.operators import daily_summaries as ds
from flarewatch.operators import observations as ob
from flarewatch.sources.tables import new_run_dir, path_exists, read_table


def year_ranges(year: int = 2025) -> list[tuple[date, date]]:
    """The months of a year, its quarters and the year itself."""
    spans = [(m, m) for m in range(1, 13)] + [(m, m + 2) for m in (1, 4, 7, 10)] + [(1, 12)]
    return [(date(year, a, 1), date(year, b, monthrange(year, b)[1])) for a, b in spans]


def _stored(spark: SparkSession, path: str, summaries: DataFrame) -> DataFrame:
    if not path_exists(spark, f"{path}/_SUCCESS"):
        summaries.write.parquet(path)
    return spark.read.parquet(path)


def range_feature_profile(spark: SparkSession, data_dir: str, ranges: Sequence[tuple[date, date]] | None = None,
                          summary_path: str | None = None) -> DataFrame:
    """Quartiles of every model feature over ranges of dates; summaries stored at ``summary_path`` are used again."""
    valid = ob.valid_rows(read_table(spark, data_dir, "observations"))
    stored = _stored(spark, summary_path or new_run_dir(spark, "feature-summaries"), ds.feature_summaries(valid, MODEL_FEATURES))
    return ds.range_profile(stored, year_ranges() if ranges is None else ranges, MODEL_FEATURES)


def user_turnover(spark: SparkSession, data_dir: str, summary_path: str | None = None) -> DataFrame:
    """Users who stayed, left or joined between every two months of the log; summaries stored at ``summary_path`` are used again."""
    log = read_table(spark, data_dir, "prediction_log")
    return ds.monthly_turnover(_stored(spark, summary_path or new_run_dir(spark, "user-summaries"), ds.user_summaries(log)))
