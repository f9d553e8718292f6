"""Batch scoring of valid requests with a fitted model and the primary rules."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flarewatch.functions.rules import severity_triggers
from flarewatch.functions.scoring import confidence, count_high, predicted_class, risk_level
from flarewatch.operators import model as md

SCORE_COLUMNS = ["obs_id", "user_id", "received_at", "prediction", "probability", "confidence", "risk_level", "triggers"]


def score_valid(valid: DataFrame, model: PipelineModel, rules) -> DataFrame:
    """Probability, prediction, primary-rule triggers, confidence and risk of valid requests."""
    features = md.feature_order(model)
    imps = md.importances(model, features)
    scored = model.transform(valid)
    p = md.flare_probability()
    out = scored.select(*valid.columns, p.alias("probability"))
    out = out.withColumn("prediction", predicted_class(F.col("probability"))).withColumn(
        "triggers", severity_triggers(rules, F.struct(*[F.col(c) for c in dict.fromkeys(r.feature for r in rules)]), imps)
    )
    n = F.size("triggers")
    return out.withColumn("confidence", confidence(F.col("probability"), n, count_high(F.col("triggers")))).withColumn(
        "risk_level", risk_level(F.col("probability"))
    )
