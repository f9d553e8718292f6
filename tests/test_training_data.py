"""Training-table jobs against SQL, plus rank-error and quota properties."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from flarewatch.operators import training_data as td
from flarewatch.plans import reference_sql
from flarewatch.plans import training_data as jobs
from tests.conftest import data_root
from tests.frames import assert_same, duck

SQL_CHECKED_JOBS = ["class_balance", "column_profile", "check_training_columns", "impute_training_medians",
               "standardise_features", "rule_score", "bmi_band_lookup", "training_csv_roundtrip"]


@pytest.mark.parametrize("name", SQL_CHECKED_JOBS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, folder):
    d = os.path.join(data_root(), folder)
    assert_same(getattr(jobs, name)(spark, d), d, reference_sql(name))


def _sorted_values(d, column):
    return [r[0] for r in duck(d).execute(
        f"SELECT {column}::DOUBLE FROM training_rows WHERE {column} IS NOT NULL ORDER BY 1").fetchall()]


def _within_rank(values, estimate, p, err=0.01):
    n = len(values)
    lo_rank = next(i for i, v in enumerate(values) if v == estimate)
    hi_rank = max(i for i, v in enumerate(values) if v == estimate)
    target = p * n
    return lo_rank <= target + err * n + 1 and hi_rank >= target - err * n - 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_profile_rank_error(spark, folder):
    d = os.path.join(data_root(), folder)
    exact = {r.column: r for r in jobs.column_profile(spark, d).collect()}
    for r in jobs.approx_column_profile(spark, d).collect():
        e = exact[r.column]
        assert (r["count"], r["min"], r["max"]) == (e["count"], e["min"], e["max"])
        assert r.mean == pytest.approx(e.mean, rel=1e-9)
        vals = _sorted_values(d, r.column)
        for p, est in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _within_rank(vals, est, p)


def test_approx_medians_rank_error(spark, sf001):
    for r in jobs.approx_impute_medians(spark, sf001).collect():
        vals = _sorted_values(sf001, r.feature)
        assert r.non_null == len(vals)
        assert _within_rank(vals, r.median_estimate, 0.5)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_split_quotas_and_repeatability(spark, folder):
    d = os.path.join(data_root(), folder)
    a = jobs.stratified_split(spark, d)
    rows = a.collect()
    n = len(rows)
    assert n == len({r.row_id for r in rows})
    test = [r for r in rows if r.split == "test"]
    assert len(test) == math.ceil(0.2 * n)
    for label in (0, 1):
        n_c = sum(1 for r in rows if r.inflammation == label)
        t_c = sum(1 for r in test if r.inflammation == label)
        assert math.floor(0.2 * n_c) <= t_c <= math.ceil(0.2 * n_c)
    again = {(r.row_id, r.split) for r in jobs.stratified_split(spark, d).collect()}
    assert again == {(r.row_id, r.split) for r in rows}


def test_exact_median_fixture(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,), (4.0,), (10.0,)], "x double")
    med = td.exact_medians(df, ["x"]).collect()[0].x
    assert med == 3.0
    filled = [r.x for r in td.impute_medians(df, ["x"], td.exact_medians(df, ["x"])).collect()]
    assert sorted(filled) == [1.0, 2.0, 3.0, 4.0, 10.0]


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    filled = [r.x for r in td.impute_medians(df, ["x"], td.exact_medians(df, ["x"])).collect()]
    assert filled == [None, None]
    prof = td.column_profile(df, ["x"]).collect()[0]
    assert prof["count"] == 0 and prof.q50 is None and prof.mean is None


def test_missing_column_fails(spark):
    df = spark.createDataFrame([(1,)], "age int")
    with pytest.raises(ValueError, match="sex"):
        td.require_columns(df, ["age", "sex"])


@pytest.mark.parametrize("sex,age,band,mean", [(1, 39, 6, 29.5), (1, 40, 6, 29.5), (1, 19, 5, 28.0),
                                               (1, 100, None, 27.0), (None, 40, None, 27.0), (0, None, None, 27.0)])
def test_band_lookup_fixture(spark, sf001, sex, age, band, mean):
    df = spark.createDataFrame([(1, age, sex)], "row_id long, age int, sex int")
    r = td.band_lookup(df, spark.read.parquet(f"{sf001}/bmi_bands.parquet")).collect()[0]
    assert (r.band_id, r.expected_bmi) == (band, mean)
    assert (r.band_id is None) == (r.expected_bmi_sd is None)


def test_split_quota_holds_when_materialised(spark):
    """The split must not depend on how often Spark re-executes the range sort."""
    from flarewatch.sources.tables import checkpointed

    rows = spark.read.parquet(os.path.join(data_root(), "sf0.1", "training_rows.parquet"))
    flagged = checkpointed(td.stratified_test_flags(rows.select("row_id", "inflammation"), "inflammation", ["row_id"]))
    n = rows.count()
    assert flagged.filter("is_test").count() == math.ceil(0.2 * n)


def test_positions_are_a_permutation_when_materialised(spark):
    from flarewatch.operators.ordering import with_positions
    from flarewatch.sources.tables import checkpointed

    rows = spark.read.parquet(os.path.join(data_root(), "sf0.1", "training_rows.parquet")).select("row_id")
    pos = checkpointed(with_positions(rows, ["row_id"], "p", num_partitions=13))
    r = pos.agg(F.count("*").alias("n"), F.countDistinct("p").alias("d"), F.min("p").alias("lo"),
                F.max("p").alias("hi")).collect()[0]
    assert (r.n, r.d, r.lo, r.hi) == (r.n, r.n, 1, r.n)


def test_exact_quantiles_sort_only_values_near_them(spark, monkeypatch):
    import numpy as np

    from flarewatch.operators import ordering

    # made-up columns: spread values, heavy ties, two values, one value
    values = {"spread": np.random.default_rng(5).normal(size=60_000), "ties": np.repeat([1.0, 2.0, 7.0], [30_000, 1, 29_999]),
              "two": np.array([1.0, 2.0]), "one": np.array([3.0])}
    df = spark.createDataFrame([(k, float(v)) for k, vs in values.items() for v in vs] + [("none", None)], "k string, v double")
    sorted_rows = []
    original = ordering.running_total_before
    monkeypatch.setattr(ordering, "running_total_before", lambda rows, *a: sorted_rows.append(rows.count()) or original(rows, *a))
    got = {r.k: (r.q0, r.q1, r.q2) for r in ordering.exact_quantiles(df, "k", "v", [0.25, 0.5, 1.0]).collect()}
    assert set(got) == set(values) and sorted_rows[0] < 1_000
    for k, vs in values.items():
        assert got[k] == pytest.approx(tuple(np.quantile(vs, [0.25, 0.5, 1.0])), abs=1e-12)
