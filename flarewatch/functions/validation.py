"""Field rules of the scoring service, as column expressions.

An observation is valid when every model feature is present, inside its
closed bounds, and a whole number where the field is an integer.  Each
failing field yields one reason string ``'<feature>:<kind>'``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 14 model features, in the model's column order.
MODEL_FEATURES = [
    "age",
    "sex",
    "disease_duration",
    "bmi",
    "sleep_hours",
    "smoking_status",
    "air_quality_index",
    "min_temperature",
    "max_temperature",
    "humidity",
    "change_in_barometric_pressure",
    "current_pain_score",
    "last_episode_duration",
    "days_since_last_episode",
]

# Closed bounds (low, high) of each model feature in a scoring request.
FEATURE_BOUNDS = {
    "age": (18, 100),
    "sex": (0, 1),
    "disease_duration": (0, 50),
    "bmi": (10, 60),
    "sleep_hours": (0, 24),
    "smoking_status": (0, 2),
    "air_quality_index": (0, 500),
    "min_temperature": (-30, 50),
    "max_temperature": (-20, 55),
    "humidity": (0, 100),
    "change_in_barometric_pressure": (-30, 30),
    "current_pain_score": (0, 10),
    "last_episode_duration": (0, 30),
    "days_since_last_episode": (0, 180),
}

# Fields that a request must send as whole numbers.
INTEGER_FEATURES = [
    "age",
    "sex",
    "smoking_status",
    "current_pain_score",
    "last_episode_duration",
    "days_since_last_episode",
]

# The 16 features of the scheduled retraining model.
RETRAIN_FEATURES = [
    "age",
    "sex",
    "disease_duration",
    "bmi",
    "sleep_hours",
    "smoking_status",
    "air_quality_index",
    "min_temperature",
    "max_temperature",
    "humidity",
    "barometric_pressure",
    "precipitation",
    "wind_speed",
    "current_pain_score",
    "tender_joint_count",
    "swollen_joint_count",
]

# The five extra measurements of the training table beyond the model features.
EXTRA_TRAINING_FEATURES = [
    "barometric_pressure",
    "precipitation",
    "wind_speed",
    "tender_joint_count",
    "swollen_joint_count",
]

LABEL = "inflammation"


def reason(feature: str, bounds: Mapping[str, tuple[float, float]] = FEATURE_BOUNDS,
           integers: Sequence[str] = INTEGER_FEATURES) -> Column:
    """At most one failure reason for one field, or NULL when it passes."""
    x = F.col(feature)
    lo, hi = bounds[feature]
    out = F.when(x.isNull(), F.lit(f"{feature}:missing")).when(
        (x < F.lit(lo)) | (x > F.lit(hi)), F.lit(f"{feature}:out_of_range")
    )
    if feature in integers:
        out = out.when(x != F.floor(x), F.lit(f"{feature}:not_integer"))
    return out


def reasons(features: Sequence[str] = MODEL_FEATURES, bounds=FEATURE_BOUNDS, integers=INTEGER_FEATURES) -> Column:
    """``ARRAY<STRING>`` of every failing field's reason, in feature order."""
    return F.array_compact(F.array(*[reason(f, bounds, integers) for f in features]))


def is_valid(features: Sequence[str] = MODEL_FEATURES, bounds=FEATURE_BOUNDS, integers=INTEGER_FEATURES) -> Column:
    """Boolean conjunction of all field rules (cheaper than building reasons)."""
    cond = F.lit(True)
    for f in features:
        x = F.col(f)
        lo, hi = bounds[f]
        c = x.isNotNull() & (x >= F.lit(lo)) & (x <= F.lit(hi))
        if f in integers:
            c = c & (x == F.floor(x))
        cond = cond & c
    return cond
