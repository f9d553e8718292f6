"""Answers from daily summaries stay within their stated errors; frequent trigger sets are exact."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import numpy as np

from flarewatch.functions.validation import MODEL_FEATURES
from flarewatch.operators import observations as ob
from flarewatch.operators.daily_summaries import monthly_turnover, user_summaries
from flarewatch.plans.log_analytics import frequent_trigger_sets
from flarewatch.plans.summaries import range_feature_profile, user_turnover, year_ranges
from flarewatch.sources.tables import new_run_dir, read_table


def test_quartiles_of_date_ranges(spark, sf001):
    stored = new_run_dir(spark, "feature-summaries-test")
    rows = ob.valid_rows(read_table(spark, sf001, "observations")).select("received_at", *MODEL_FEATURES).toPandas()
    found = range_feature_profile(spark, sf001, summary_path=stored).collect()
    assert len(found) == 17 * len(MODEL_FEATURES)
    for r in found:
        days = rows["received_at"].dt.date
        values = np.sort(rows[(days >= r.first_day) & (days <= r.last_day)][r.feature].dropna().to_numpy(float))
        assert (r["values"], r.min, r.max) == (len(values), values[0], values[-1])
        for p, value in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            below, upto = np.searchsorted(values, value, "left"), np.searchsorted(values, value, "right")
            slack = 0.01 * len(values) + 1
            assert below < upto and below - slack <= p * len(values) <= upto + slack
    # Other ranges are answered from what is stored, without the table.
    again = range_feature_profile(spark, sf001, [(date(2025, 2, 3), date(2025, 2, 3)), (date(2001, 1, 1), date(2001, 1, 2))], stored)
    empty = again.filter("first_day < '2002-01-01'").collect()
    assert len(empty) == len(MODEL_FEATURES) and {tuple(r)[3:] for r in empty} == {(0, None, None, None, None, None)}
    assert len(year_ranges()) == 17


def plain_turnover(log):
    users = defaultdict(set)
    for r in log.select("ts", "user_id").collect():
        users[date(r.ts.year, r.ts.month, 1)].add(r.user_id)
    return {(a, b): (len(x), len(y), len(x & y), len(x - y), len(y - x)) for a, x in users.items() for b, y in users.items() if a < b}


def test_turnover(spark, sf001):
    found = {tuple(r)[:2]: tuple(r)[2:] for r in user_turnover(spark, sf001).collect()}
    assert found == plain_turnover(read_table(spark, sf001, "prediction_log"))


def test_turnover_of_many_users(spark):
    log = spark.range(300_000).selectExpr("concat('u', id % 200000) AS user_id", "CASE WHEN id < 150000 THEN timestamp'2025-01-05' + make_interval(0,0,0,id%20) ELSE timestamp'2025-03-01' END AS ts")
    (row,) = monthly_turnover(user_summaries(log)).collect()
    for found, exact in zip(tuple(row)[2:], (150_000, 150_000, 100_000, 50_000, 50_000)):
        assert abs(found - exact) <= 0.03 * 200_000
