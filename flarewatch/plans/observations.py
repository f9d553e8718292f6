"""Jobs over raw scoring requests: exactly-once copy, validation, quarantine,
reason counts and trigger naming by the primary rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flarewatch.functions.rules import load_rules
from flarewatch.operators import observations as ob
from flarewatch.operators.runs import latest_importances
from flarewatch.sources.tables import new_run_dir, read_table

PRIMARY_RULES = "primary"


def dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request id, every column unchanged, valid or not."""
    return ob.dedupe(read_table(spark, data_dir, "observations"))


def write_quarantine(rejected: DataFrame, path: str) -> str:
    rejected.write.mode("errorifexists").parquet(path)
    return path


def validate_observations(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Requests that pass the field rules, one per id; the rejected ones are
    written with their reasons to a quarantine table first."""
    obs = read_table(spark, data_dir, "observations")
    valid, rejected = ob.split_valid_rejected(obs)
    write_quarantine(rejected, quarantine_path or new_run_dir(spark, "quarantine"))
    return valid


def observation_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine view: failing requests with every reason, one per id."""
    return ob.rejected_rows(read_table(spark, data_dir, "observations"))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct failing requests per reason and their share of all requests."""
    return ob.reason_counts(read_table(spark, data_dir, "observations"))


def compute_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-rule triggers of each valid request, with severity, impact from
    the latest recorded importances, and position by impact."""
    valid = ob.valid_rows(read_table(spark, data_dir, "observations"))
    rules = load_rules(read_table(spark, data_dir, "trigger_rules"), PRIMARY_RULES)
    imps = latest_importances(read_table(spark, data_dir, "model_runs"))
    return ob.named_triggers(valid, rules, imps)
