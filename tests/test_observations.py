"""Validation, quarantine, dedupe and primary-rule triggers."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from flarewatch.functions.validation import MODEL_FEATURES
from flarewatch.operators import observations as ob

SQL_CHECKED_JOBS = ["dedupe_observations", "validate_observations", "observation_rejects", "reject_reason_counts",
               "compute_triggers"]


GOOD = dict(age=45.0, sex=0.0, disease_duration=8.0, bmi=28.5, sleep_hours=5.5, smoking_status=0.0,
            air_quality_index=120.0, min_temperature=3.0, max_temperature=10.0, humidity=85.0,
            change_in_barometric_pressure=-12.0, current_pain_score=7.0, last_episode_duration=5.0,
            days_since_last_episode=14.0)


def _obs(spark, changes):
    rows = []
    for i, ch in enumerate(changes):
        vals = dict(GOOD, **ch)
        rows.append((i, datetime(2025, 1, 1, tzinfo=timezone.utc), None, "u", *[vals[f] for f in MODEL_FEATURES]))
    schema = "obs_id long, received_at timestamp, observed_at timestamp, user_id string, " + ", ".join(
        f"{f} double" for f in MODEL_FEATURES)
    return spark.createDataFrame(rows, schema)


def test_bounds_and_whole_numbers(spark):
    cases = [{}, {"age": 17.0}, {"age": 101.0}, {"age": 18.0}, {"age": 100.0}, {"bmi": None},
             {"smoking_status": 0.5}, {"age": 45.5, "humidity": 140.0}, {"min_temperature": 50.0, "max_temperature": -20.0}]
    obs = _obs(spark, cases)
    valid = {r.obs_id for r in ob.valid_rows(obs).collect()}
    assert valid == {0, 3, 4, 8}
    rej = {r.obs_id: r.reasons for r in ob.rejected_rows(obs).collect()}
    assert rej[1] == ["age:out_of_range"] and rej[5] == ["bmi:missing"]
    assert rej[6] == ["smoking_status:not_integer"]
    assert rej[7] == ["age:not_integer", "humidity:out_of_range"]
    assert set(rej) | valid == set(range(len(cases))) and not (set(rej) & valid)


def test_repeated_delivery_kept_once(spark):
    obs = _obs(spark, [{}, {}, {"age": 17.0}])
    twice = obs.union(obs)
    assert ob.dedupe(twice).count() == 3
    assert ob.valid_rows(twice).count() == 2
    assert ob.rejected_rows(twice).count() == 1
