"""Jobs that store the prediction log in typed form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flarewatch.operators.log_parsing import parse_log
from flarewatch.sources.prediction_log import by_date
from flarewatch.sources.tables import new_run_dir, read_table


def parse_prediction_log(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Typed log: parsed triggers, features as columns, a features_ok flag.

    The typed log is written once, partitioned by the UTC date of ``ts``
    (JSON is parsed once, after the shuffle); rows whose features text is
    not a JSON object are then copied from it into a quarantine table,
    reading only the flag-filtered rows.
    """
    run = run_dir or new_run_dir(spark, "parsed_log")
    # Shuffle the raw rows by (date, id) first: the range partitioner samples
    # its input, and sampling the raw text costs a scan, not a JSON parse.
    staged = by_date(read_table(spark, data_dir, "prediction_log"))
    typed = parse_log(staged, keep=["date"])
    typed.write.mode("errorifexists").partitionBy("date").parquet(f"{run}/typed")
    stored = spark.read.parquet(f"{run}/typed")
    stored.filter(~F.col("features_ok")).drop("date").write.mode("errorifexists").parquet(f"{run}/quarantine")
    return stored.drop("date")
