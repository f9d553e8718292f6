"""Jobs over the labelled training table (``training_rows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flarewatch.functions.validation import EXTRA_TRAINING_FEATURES, LABEL, MODEL_FEATURES
from flarewatch.operators import training_data as td
from flarewatch.sources.csv import read_training_csv, write_csv
from flarewatch.sources.tables import new_run_dir, read_table

PROFILE_COLUMNS = [*MODEL_FEATURES, *EXTRA_TRAINING_FEATURES, LABEL]
ALL_FEATURES = [*MODEL_FEATURES, *EXTRA_TRAINING_FEATURES]


def _rows(spark, data_dir):
    return read_table(spark, data_dir, "training_rows")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per label value over all stored rows."""
    return td.class_balance(_rows(spark, data_dir), LABEL)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact description of every numeric training column."""
    return td.column_profile(_rows(spark, data_dir), PROFILE_COLUMNS)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column description with sketch quartiles (rank error 1e-4)."""
    return td.approx_column_profile(_rows(spark, data_dir), PROFILE_COLUMNS)


def check_training_columns(spark: SparkSession, data_dir: str, required=None) -> DataFrame:
    """Presence and null counts of the required training columns."""
    return td.column_check(_rows(spark, data_dir), required or [*MODEL_FEATURES, LABEL])


def impute_training_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls of the 14 features replaced by exact column medians over all stored rows."""
    rows = _rows(spark, data_dir)
    filled = td.impute_medians(rows, MODEL_FEATURES, td.exact_medians(rows, MODEL_FEATURES))
    return filled.select("row_id", *MODEL_FEATURES, LABEL)


def approx_impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch medians (rank error 1e-4) and non-null counts of the 19 features."""
    return td.approx_medians(_rows(spark, data_dir), ALL_FEATURES)


def stratified_split(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Repeatable stratified train/test assignment of distinct row ids."""
    rows = _rows(spark, data_dir).select("row_id", LABEL).dropDuplicates(["row_id"])
    flagged = td.stratified_test_flags(rows, LABEL, ["row_id"], test_share, seed)
    return flagged.select("row_id", LABEL, F.when(F.col("is_test"), "test").otherwise("train").alias("split"))


def standardise_features(spark: SparkSession, data_dir: str, train_before: str = "2025-10-01") -> DataFrame:
    """The 14 features standardised with training-period statistics."""
    rows = _rows(spark, data_dir).dropDuplicates(["row_id"])
    fit = rows.filter(F.col("collected_on") < F.lit(train_before).cast("date"))
    return td.standardise(rows.select("row_id", *MODEL_FEATURES), fit, MODEL_FEATURES)


def rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive rule score, rule label and label text per stored row."""
    return td.rule_score(_rows(spark, data_dir))


def bmi_band_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected BMI by sex and age band per stored row, 27.0 when no band."""
    return td.band_lookup(_rows(spark, data_dir), read_table(spark, data_dir, "bmi_bands"))


def training_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training rows written as header CSV and read back with their own schema."""
    rows = _rows(spark, data_dir)
    path = write_csv(rows, out_dir or new_run_dir(spark, "training_csv"))
    return read_training_csv(spark, path, rows.schema)
