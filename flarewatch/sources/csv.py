"""Header CSV export and typed CSV import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_csv(df: DataFrame, path: str) -> str:
    """Header CSV without an index column; nulls as empty fields."""
    df.write.mode("errorifexists").option("header", True).option("nullValue", "").csv(path)
    return path


def read_training_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read header CSV with an explicit schema (no inference pass)."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("nullValue", "")
        .csv(path)
    )


# Layout of an exported model comparison table (one row per model and feature set).
COMPARISON_CSV_SCHEMA = (
    "Model STRING, Type STRING, Features INT, Accuracy DOUBLE, Precision DOUBLE, Recall DOUBLE, F1 DOUBLE, AUC DOUBLE"
)


def comparison_csv_rows(comparison: DataFrame, feature_counts: dict[str, int]) -> DataFrame:
    """A ``model_comparison`` result in the exported CSV layout."""
    from pyspark.sql import functions as F

    counts = F.create_map(*[x for k, v in feature_counts.items() for x in (F.lit(k), F.lit(v))])
    return comparison.select(
        F.col("model_name").alias("Model"), F.col("feature_set").alias("Type"),
        F.element_at(counts, F.col("feature_set")).cast("int").alias("Features"),
        F.col("accuracy").alias("Accuracy"), F.col("precision").alias("Precision"),
        F.col("recall").alias("Recall"), F.col("f1").alias("F1"), F.col("auc").alias("AUC"),
    )


def read_comparison_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported comparison table (header CSV) with its fixed schema."""
    return spark.read.schema(COMPARISON_CSV_SCHEMA).option("header", True).option("mode", "FAILFAST").csv(path)
