"""Raw scoring requests: exactly-once copies, validation, quarantine, triggers.

A request delivered twice carries the same ``obs_id`` and identical values.
``dropDuplicates`` on the id is an aggregate with a map-side partial step, so
even a request copied a million times ships one row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flarewatch.functions.rules import Rule, ranked_severity_triggers
from flarewatch.functions.validation import MODEL_FEATURES, is_valid, reasons

OBSERVATION_COLUMNS = ["obs_id", "received_at", "observed_at", "user_id", *MODEL_FEATURES]


def dedupe(obs: DataFrame, key: str = "obs_id") -> DataFrame:
    """One row per request id (copies are identical, so any copy will do)."""
    return obs.dropDuplicates([key])


def valid_rows(obs: DataFrame) -> DataFrame:
    """Requests passing every field rule, one row per ``obs_id``."""
    return dedupe(obs.filter(is_valid())).select(*OBSERVATION_COLUMNS)


def rejected_rows(obs: DataFrame) -> DataFrame:
    """Requests failing any field rule with every reason, one row per ``obs_id``."""
    flagged = obs.select("obs_id", "received_at", "user_id", reasons().alias("reasons")).filter(
        F.size("reasons") > 0
    )
    return dedupe(flagged).withColumn("n_reasons", F.size("reasons").cast("int"))


def split_valid_rejected(obs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows and the quarantine, computed from the same input."""
    return valid_rows(obs), rejected_rows(obs)


def reason_counts(obs: DataFrame) -> DataFrame:
    """Requests per failure reason and their share of all distinct requests."""
    per_reason = (
        rejected_rows(obs)
        .select(F.explode("reasons").alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    total = dedupe(obs.select("obs_id")).agg(F.count(F.lit(1)).alias("_ids"))
    return per_reason.crossJoin(F.broadcast(total)).select(
        "reason", "requests", (F.col("requests") / F.col("_ids")).alias("share")
    )


def named_triggers(valid: DataFrame, rules: Sequence[Rule], importances: DataFrame) -> DataFrame:
    """One row per fired (obs_id, trigger) with severity, impact and position.

    ``importances`` is a one-row DataFrame with a ``MAP<STRING, DOUBLE>``
    column ``importances`` (broadcast: one row by construction).  Positions
    come from sorting each observation's own small array, so there is no
    shuffle and no window.
    """
    features = F.struct(*[F.col(c) for c in dict.fromkeys(r.feature for r in rules)])
    with_imp = valid.crossJoin(F.broadcast(importances.select("importances")))
    ranked = with_imp.select(
        "obs_id", F.posexplode(ranked_severity_triggers(rules, features, F.col("importances"))).alias("pos", "t")
    )
    return ranked.select(
        "obs_id",
        F.col("t.trigger").alias("trigger"),
        F.col("t.severity").alias("severity"),
        F.col("t.impact_score").alias("impact_score"),
        (F.col("pos") + 1).cast("int").alias("position"),
    )
