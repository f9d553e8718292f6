"""Jobs over the prediction log: trailing-window analytics and daily rollups.

The window is ``ts >= as_of - days`` (inclusive, no upper bound); ``as_of``
is explicit so results are repeatable.  Every stored row counts, retried
inserts included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flarewatch.functions.json import triggers_or_empty
from flarewatch.functions.rules import load_rules
from flarewatch.functions.scoring import confidence, count_high, predicted_class, risk_level
from flarewatch.functions.time import DEFAULT_DAYS, in_trailing_window, window_start
from flarewatch.operators import log_analytics as la
from flarewatch.operators import users as us
from flarewatch.operators.explanations import explained_flares
from flarewatch.operators.service import service_periods, service_report
from flarewatch.operators.trigger_sets import frequent_sets
from flarewatch.operators.warning_signs import warning_signs
from flarewatch.sources.tables import read_table

NAME_RULES = "names_7"


def read_log(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """The prediction log: ``log_path`` when given (for example the typed,
    date-partitioned log written by ``parse_prediction_log``), else the
    ``prediction_log`` table of ``data_dir``."""
    if log_path is not None:
        return spark.read.parquet(log_path)
    return read_table(spark, data_dir, "prediction_log")


def log_window(spark: SparkSession, data_dir: str, as_of=None, days: int = DEFAULT_DAYS,
               log_path: str | None = None) -> DataFrame:
    return trailing(read_log(spark, data_dir, log_path), as_of, days)


def trailing(log: DataFrame, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    """Rows with ``ts >= as_of - days``.  A log partitioned by ``date`` (UTC
    date of ts, as this library writes it) is also pruned by folder."""
    rows = log.filter(in_trailing_window("ts", as_of, days))
    if "date" in log.columns:
        rows = rows.filter(F.col("date") >= F.lit(window_start(as_of, days).date())).drop("date")
    return rows


def _rules(spark: SparkSession, data_dir: str, rule_set: str = NAME_RULES):
    return load_rules(read_table(spark, data_dir, "trigger_rules"), rule_set)


def analytics_overview(spark: SparkSession, data_dir: str, as_of=None, days: int = DEFAULT_DAYS,
                       log_path: str | None = None) -> DataFrame:
    """Count, flare rate, high-risk count and mean confidence in the window."""
    return la.overview(log_window(spark, data_dir, as_of, days, log_path), days)


def analytics_triggers(spark: SparkSession, data_dir: str, as_of=None, days: int = DEFAULT_DAYS,
                       log_path: str | None = None) -> DataFrame:
    """Frequency, severity split and flare correlation per stored trigger."""
    return la.trigger_frequency(log_window(spark, data_dir, as_of, days, log_path)).orderBy(
        F.desc("count"), F.asc("trigger")
    )


def analytics_combinations(spark: SparkSession, data_dir: str, as_of=None, days: int = DEFAULT_DAYS,
                           k: int = 10, log_path: str | None = None) -> DataFrame:
    """The ``k`` most frequent combinations of two or more stored triggers."""
    return la.top_combinations(log_window(spark, data_dir, as_of, days, log_path), k)


def trigger_statistics(spark: SparkSession, data_dir: str, as_of=None, days: int = DEFAULT_DAYS,
                       log_path: str | None = None) -> DataFrame:
    """Per-trigger counts, share, severity split and mean impact, with defaults."""
    return la.trigger_statistics(log_window(spark, data_dir, as_of, days, log_path))


def trigger_relative_risk(spark: SparkSession, data_dir: str, as_of=None, days: int = DEFAULT_DAYS,
                          log_path: str | None = None) -> DataFrame:
    """Relative flare risk with and without each stored trigger."""
    return la.trigger_relative_risk(log_window(spark, data_dir, as_of, days, log_path))


def combination_stats(spark: SparkSession, data_dir: str, as_of=None, days: int = DEFAULT_DAYS,
                      k: int = 10, log_path: str | None = None) -> DataFrame:
    """Top combinations with frequency, flare rate, mean probability and the distinct count."""
    return la.combination_stats(log_window(spark, data_dir, as_of, days, log_path), k)


def combination_keys(spark: SparkSession, data_dir: str, as_of=None, days: int = DEFAULT_DAYS,
                     log_path: str | None = None) -> DataFrame:
    """Canonical combination key of each windowed prediction with two or more triggers."""
    return la.combination_keys(log_window(spark, data_dir, as_of, days, log_path))


def top_trigger_correlation(spark: SparkSession, data_dir: str, as_of=None, days: int = DEFAULT_DAYS,
                            k: int = 5, log_path: str | None = None) -> DataFrame:
    """Feature-derived triggers (seven-rule set) with the highest flare share."""
    return us.top_trigger_correlation(log_window(spark, data_dir, as_of, days, log_path), _rules(spark, data_dir), k)


def user_summary(spark: SparkSession, data_dir: str, as_of=None, days: int = DEFAULT_DAYS,
                 log_path: str | None = None) -> DataFrame:
    """Per-user totals and flare rate in the window."""
    return us.user_summary(log_window(spark, data_dir, as_of, days, log_path))


def user_top_triggers(spark: SparkSession, data_dir: str, as_of=None, days: int = DEFAULT_DAYS,
                      k: int = 5, log_path: str | None = None) -> DataFrame:
    """Per user, the feature-derived triggers most associated with flares."""
    return us.user_top_triggers(log_window(spark, data_dir, as_of, days, log_path), _rules(spark, data_dir), k)


def user_recent_predictions(spark: SparkSession, data_dir: str, as_of=None, days: int = DEFAULT_DAYS,
                            k: int = 15, log_path: str | None = None) -> DataFrame:
    """Each user's latest predictions with pain score and feature-derived triggers."""
    return us.recent_predictions(log_window(spark, data_dir, as_of, days, log_path), _rules(spark, data_dir), k)


def user_insights(spark: SparkSession, data_dir: str, as_of=None, days: int = DEFAULT_DAYS,
                  log_path: str | None = None) -> DataFrame:
    """Per-user insight document: totals, flare rate, top triggers, recent predictions."""
    return us.user_insights(log_window(spark, data_dir, as_of, days, log_path), _rules(spark, data_dir))


def user_log_scan(spark: SparkSession, data_dir: str, user: str | None = None, as_of=None,
                  days: int = DEFAULT_DAYS) -> DataFrame:
    """One user's windowed predictions, newest first (default: the busiest user)."""
    log = read_table(spark, data_dir, "prediction_log")
    target = user if user is not None else us.busiest_user(log)
    return us.user_log_scan(trailing(log, as_of, days), target)


def log_window_scan(spark: SparkSession, data_dir: str, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    """The columns analytics need, over the window; pruned and pushed into the scan."""
    return log_window(spark, data_dir, as_of, days).select(
        "id", "ts", "user_id", "prediction", "risk_level", "confidence", "triggers"
    )


def trigger_names(spark: SparkSession, data_dir: str, rule_set: str) -> DataFrame:
    """Names recomputed from every logged feature document by a name-only rule set."""
    log = read_table(spark, data_dir, "prediction_log").select("id", "features")
    return us.feature_trigger_names(log, _rules(spark, data_dir, rule_set))


def trigger_names_7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigger names by the seven-rule set, defaults for missing values."""
    return trigger_names(spark, data_dir, "names_7")


def trigger_names_9(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigger names by the older nine-rule set, defaults for missing values."""
    return trigger_names(spark, data_dir, "names_9")


def daily_summary_counts(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Daily prediction counts by exact risk level over the whole log."""
    return la.daily_counts(read_log(spark, data_dir, log_path).drop("date"))


def daily_trigger_rollup(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Daily counts of each stored trigger, high-severity elements and flares."""
    return la.daily_trigger_counts(read_log(spark, data_dir, log_path).drop("date"))


def recompute_confidence_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute prediction, confidence and risk from probability and stored
    triggers, and flag rows whose stored values disagree."""
    log = read_table(spark, data_dir, "prediction_log")
    parsed = log.withColumn("_t", triggers_or_empty("triggers"))
    n = F.size("_t").cast("int")
    h = count_high(F.col("_t")).cast("int")
    p = F.col("probability")
    out = parsed.select(
        "id",
        n.alias("n_triggers"),
        h.alias("n_high"),
        predicted_class(p).alias("prediction_expected"),
        risk_level(p).alias("risk_expected"),
        confidence(p, n, h).alias("confidence_expected"),
        "prediction",
        "risk_level",
        "confidence",
    )
    matches = (
        (F.col("prediction") == F.col("prediction_expected"))
        & (F.col("risk_level") == F.col("risk_expected"))
        & (F.abs(F.col("confidence") - F.col("confidence_expected")) <= F.lit(1e-9))
    )
    return out.select(
        "id", "n_triggers", "n_high", "prediction_expected", "risk_expected", "confidence_expected",
        F.coalesce(matches, F.lit(False)).alias("matches"),
    )


def frequent_trigger_sets(spark: SparkSession, data_dir: str, min_share: float = 0.01, log_path: str | None = None) -> DataFrame:
    """Trigger sets in at least ``min_share`` of the whole log, with flare rates beside those of their parts."""
    return frequent_sets(read_log(spark, data_dir, log_path), min_share)


def flare_warning_signs(spark: SparkSession, data_dir: str, as_of=None, days: int = 7, log_path: str | None = None) -> DataFrame:
    """How often a flare-free prediction with each trigger is followed by the user's flare within ``days``.

    Only predictions whose following days had passed by ``as_of`` count.
    """
    log = read_log(spark, data_dir, log_path)
    cases = log.filter((F.col("prediction") == 0) & (F.col("ts") <= F.lit(window_start(as_of, days))))
    return warning_signs(log, cases, days)


def flare_explanations(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Each user's latest predicted flare: its triggers, the logged value behind each, and what that feature means."""
    return explained_flares(read_log(spark, data_dir, log_path), _rules(spark, data_dir, "primary"))


def model_service_report(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Which gradient-boosted model was in service when, and what was predicted in that time."""
    runs = read_table(spark, data_dir, "model_runs").filter(F.col("model_type") == "gradient_boosting")
    return service_report(read_log(spark, data_dir, log_path), service_periods(runs))
