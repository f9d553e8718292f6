"""Interval lookup against a comparison of every value with every interval."""

from __future__ import annotations

import random

import pytest

from flarewatch.operators.intervals import first_interval


@pytest.mark.parametrize("count", [0, 1, 7, 300])
def test_first_interval_equals_brute_force(spark, count):
    draw = random.Random(count)

    def number():
        return draw.choice([None, draw.randint(0, 20), draw.randint(0, 80) / 4, draw.uniform(0, 20)])

    held = [(draw.choice(["a", "b", None]), number(), number(), i) for i in range(count)]
    held += [row[:3] + (row[3] + 1000,) for row in held[:3]]
    values = [(draw.choice(["a", "b", "c", None]), number()) for _ in range(200)]
    expected = {}
    for group, value in values:
        hits = [i for g, low, high, i in held if None not in (group, value, low, high) and g == group and low <= value <= high]
        if hits:
            expected[group, float(value)] = min(hits)
    found = first_interval(spark.createDataFrame([(g, None if v is None else float(v)) for g, v in values], "g string, v double"),
                           spark.createDataFrame([(g, *[None if x is None else float(x) for x in (a, b)], i) for g, a, b, i in held],
                                                 "g string, low double, high double, i long"), ["g"], "v", "low", "high", "i")
    rows = found.collect()
    assert len(rows) == len(expected) and {(r.g, r.v): r.i for r in rows} == expected


def test_no_interval_is_compared_with_every_value(spark):
    values = spark.range(1000).selectExpr("1 AS g", "id / 7 AS v")
    held = spark.range(1000).selectExpr("1 AS g", "id / 3 AS low", "id / 2 AS high", "id AS i")
    plan = first_interval(values, held, ["g"], "v", "low", "high", "i")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and plan.count("BroadcastNestedLoopJoin") <= 1  # the one joins a single row
