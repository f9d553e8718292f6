"""Scalar scoring expressions: prediction, confidence, risk level, label text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decision threshold and confidence / risk constants of the scoring service.
PREDICTION_THRESHOLD = 0.5
CONFIDENT_HIGH = 0.7
CONFIDENT_LOW = 0.3
BASE_CONFIDENT = 0.85
BASE_UNSURE = 0.65
CONFIDENCE_CAP = 0.95
BOOST_CAP = 0.15
BOOST_PER_TRIGGER = 0.03
BOOST_PER_HIGH = 0.02
RISK_HIGH = 0.6
RISK_MODERATE = 0.4


def predicted_class(probability: Column) -> Column:
    """1 iff the flare probability is strictly above 0.5."""
    return (probability > F.lit(PREDICTION_THRESHOLD)).cast("int")


def confidence(probability: Column, n_triggers: Column, n_high: Column) -> Column:
    """Confidence from probability and the number of (high-severity) triggers."""
    base = F.when(
        (probability > F.lit(CONFIDENT_HIGH)) | (probability < F.lit(CONFIDENT_LOW)), F.lit(BASE_CONFIDENT)
    ).otherwise(F.lit(BASE_UNSURE))
    boost = F.least(
        F.lit(BOOST_CAP), F.lit(BOOST_PER_TRIGGER) * n_triggers + F.lit(BOOST_PER_HIGH) * n_high
    )
    return F.when(n_triggers > 0, F.least(F.lit(CONFIDENCE_CAP), base + boost)).otherwise(base)


def risk_level(probability: Column) -> Column:
    return (
        F.when(probability >= F.lit(RISK_HIGH), F.lit("high"))
        .when(probability >= F.lit(RISK_MODERATE), F.lit("moderate"))
        .otherwise(F.lit("low"))
    )


def label_text(label: Column) -> Column:
    return F.when(label == 1, F.lit("Inflammation")).otherwise(F.lit("Remission"))


def count_high(triggers: Column) -> Column:
    return F.size(F.filter(triggers, lambda t: t["severity"] == F.lit("high")))


def safe_ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """``num / den`` as DOUBLE; ``default`` when the denominator is zero or null."""
    fallback = F.lit(default).cast("double")
    return F.when(den != 0, num.cast("double") / den.cast("double")).otherwise(fallback)
