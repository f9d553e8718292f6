"""Typed view of the prediction log's JSON text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flarewatch.functions.json import is_json_object, parse_features, parse_triggers
from flarewatch.functions.validation import MODEL_FEATURES

BASE_COLUMNS = ["id", "ts", "user_id", "prediction", "probability", "confidence", "risk_level"]


def parse_log(log: DataFrame, features: Sequence[str] = MODEL_FEATURES, keep: Sequence[str] = ()) -> DataFrame:
    """Parsed triggers (NULL when the text is not a JSON array), an object
    check on the features text, and each feature as DOUBLE by exact key
    (NULL when absent, JSON null, or the document is broken).  ``keep``
    names extra columns passed through unchanged."""
    fx = parse_features("features", features)
    ok = is_json_object("features")
    return log.select(
        *BASE_COLUMNS,
        *keep,
        parse_triggers("triggers").alias("triggers"),
        ok.alias("features_ok"),
        fx.alias("_fx"),
    ).select(
        *BASE_COLUMNS, "triggers", "features_ok",
        *[F.when(F.col("features_ok"), F.col(f"_fx.{f}")).alias(f) for f in features],
        *keep,
    )
