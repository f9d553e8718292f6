"""Jobs over stored holdout scores of several model kinds and feature sets.

Each ``holdout_scores`` row takes its label from ``training_rows`` by
``row_id``; rows without a match are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flarewatch.functions.validation import LABEL
from flarewatch.operators import metrics as mt
from flarewatch.operators.calibration import calibration
from flarewatch.sources.csv import comparison_csv_rows, read_comparison_csv, write_csv
from flarewatch.sources.tables import new_run_dir, output_dir, read_table, table_path, write_version

GROUPS = ["model_name", "feature_set"]


def labelled_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_table(spark, data_dir, "holdout_scores").select("row_id", *GROUPS, "score")
    return mt.label_by_key(scores, read_table(spark, data_dir, "training_rows"), "row_id", LABEL)


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and F1 per model and feature set."""
    return mt.confusion(labelled_holdout(spark, data_dir), GROUPS, label=LABEL)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class metrics with macro and weighted averages per model and feature set."""
    conf = mt.confusion(labelled_holdout(spark, data_dir), GROUPS, label=LABEL)
    return mt.class_report(conf, GROUPS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC (ties one half) per model and feature set."""
    return mt.roc_auc(labelled_holdout(spark, data_dir), GROUPS, label=LABEL)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and AUC side by side per model and feature set."""
    return mt.comparison(labelled_holdout(spark, data_dir), GROUPS, label=LABEL)


# Feature counts of the two holdout feature sets, as the exported comparison table records them.
FEATURE_SET_SIZES = {"combined": 11, "separate": 12}


def comparison_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The model comparison exported as header CSV (Model, Type, Features,
    Accuracy, Precision, Recall, F1, AUC) and read back with that fixed schema."""
    rows = comparison_csv_rows(model_comparison(spark, data_dir), FEATURE_SET_SIZES)
    path = write_csv(rows, out_dir or new_run_dir(spark, "comparison_csv"))
    return read_comparison_csv(spark, path)


def score_calibration(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ranges of scores with the flare probability that they stand for, per model and feature set.

    The table is saved as a new version under ``out_dir``, for ``calibrated_probability`` to apply to new scores.
    """
    found = calibration(labelled_holdout(spark, data_dir), GROUPS, label=LABEL)
    base = out_dir or output_dir(spark, "calibration", table_path(data_dir, "holdout_scores"))
    return spark.read.parquet(write_version(found, base))
