"""Training-table work: balance, profiles, imputation, split, scaling, rules.

Exact quantiles and the stratified split use range-partitioned sorts with
per-partition offsets (see ``ordering``); no step holds a whole column or a
whole class in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flarewatch.functions.scoring import label_text
from flarewatch.operators.intervals import first_interval
from flarewatch.operators.ordering import exact_quantiles, with_positions

QUARTILES = (0.25, 0.5, 0.75)
# percentile_approx accuracy: relative rank error 1/accuracy (1e-4, well inside 1e-2).
APPROX_ACCURACY = 10_000


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    """Fail with the list of absent columns (schema only, no job)."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def column_check(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Per required column: present?, null rows (null if absent), all rows."""
    present = [c for c in required if c in df.columns]
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(present)]
    )
    idx = {c: i for i, c in enumerate(present)}
    entries = [
        F.struct(
            F.lit(c).alias("column"),
            F.lit(c in idx).alias("present"),
            (F.col(f"_null_{idx[c]}") if c in idx else F.lit(None).cast("bigint")).alias("null_rows"),
        )
        for c in required
    ]
    return counts.select(F.inline(F.array(*entries)), F.col("_rows").alias("rows"))


def class_balance(df: DataFrame, label: str) -> DataFrame:
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    return per.crossJoin(F.broadcast(total)).select(label, "rows", (F.col("rows") / F.col("_n")).alias("share"))


def _long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value) pairs as DOUBLE, one per cell."""
    return df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns]))
    )


def _moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample sd, min, max of each column: one wide aggregate, then unpivot."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"c{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        F.col(f"c{i}").alias("count"),
                        F.col(f"m{i}").alias("mean"),
                        F.col(f"s{i}").alias("stddev"),
                        F.col(f"lo{i}").alias("min"),
                        F.col(f"hi{i}").alias("max"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        )
    )


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample sd, min, exact interpolated quartiles, max per column."""
    q = exact_quantiles(_long(df, columns), "column", "value", QUARTILES)
    return _moments(df, columns).join(q, "column", "left").select(
        "column", "count", "mean", "stddev", "min",
        F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max",
    )


def approx_column_profile(df: DataFrame, columns: Sequence[str], accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As :func:`column_profile` with quartiles from a mergeable quantile sketch."""
    aggs = [
        F.percentile_approx(F.col(c).cast("double"), list(QUARTILES), accuracy).alias(f"q{i}")
        for i, c in enumerate(columns)
    ]
    sketch = df.agg(*aggs).select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"q{i}").alias("q")) for i, c in enumerate(columns)]))
    )
    return _moments(df, columns).join(sketch, "column").select(
        "column", "count", "mean", "stddev", "min",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max",
    )


def exact_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with the exact median of each column (null when all null)."""
    q = exact_quantiles(_long(df, columns), "column", "value", [0.5])
    return q.groupBy().pivot("column", list(columns)).agg(F.first("q0"))


def impute_medians(df: DataFrame, columns: Sequence[str], medians: DataFrame) -> DataFrame:
    """Replace nulls by the one-row ``medians``; values become DOUBLE."""
    m = medians.select(*[F.col(c).alias(f"_med_{c}") for c in columns])
    # medians holds exactly one row: a proven bound for the broadcast.
    j = df.crossJoin(F.broadcast(m))
    return j.select(
        *[c for c in df.columns if c not in columns],
        *[F.coalesce(F.col(c).cast("double"), F.col(f"_med_{c}")).alias(c) for c in columns],
    )


def approx_medians(df: DataFrame, columns: Sequence[str], accuracy: int = APPROX_ACCURACY) -> DataFrame:
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.percentile_approx(x, 0.5, accuracy).alias(f"m{i}"), F.count(x).alias(f"n{i}")]
    return df.agg(*aggs).select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("feature"), F.col(f"m{i}").alias("median_estimate"),
                             F.col(f"n{i}").alias("non_null"))
                    for i, c in enumerate(columns)
                ]
            )
        )
    )


def stratified_test_flags(df: DataFrame, label: str, key: Sequence[str], test_share: float = 0.2,
                          seed: int = 42) -> DataFrame:
    """Add ``is_test``: exactly ceil(share * n) test rows, floor or ceil per class.

    Rows are ordered within their class by a seeded hash of the first of ``key``
    and then by ``key``, and the first k_c of each class go to test.  Class quotas use largest remainders,
    computed on the per-class count table (one row per label value).
    """
    frac = Fraction(test_share).limit_denominator(1_000_000)
    num, den = frac.numerator, frac.denominator
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key[0])))
    pos = with_positions(hashed, [label, "_h", *key], "_pos")

    classes = pos.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"), F.min("_pos").alias("_start"))
    everything = Window.partitionBy()  # over the per-class table only
    base = F.expr(f"_nc * {num} div {den}")
    rem = F.col("_nc") * num - F.col("_base") * den
    total_test = F.expr(f"(_n_all * {num} + {den - 1}) div {den}")
    quota = (
        classes.withColumn("_base", base)
        .withColumn("_rem", rem)
        .withColumn("_n_all", F.sum("_nc").over(everything))
        .withColumn("_extra_total", total_test - F.sum("_base").over(everything))
    )
    order = Window.orderBy(F.desc("_rem"), F.asc(label))
    quota = quota.withColumn(
        "_k", F.col("_base") + F.when(F.row_number().over(order) <= F.col("_extra_total"), 1).otherwise(0)
    ).select(label, "_start", "_k")
    # quota has one row per label value.
    return (
        pos.join(F.broadcast(quota), label)
        .withColumn("is_test", (F.col("_pos") - F.col("_start")) < F.col("_k"))
        .drop("_h", "_pos", "_start", "_k")
    )


def stratified_folds(df: DataFrame, label: str, key: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` from 1 to ``folds``: each label's rows are dealt out in turn, in the order of a seeded hash of ``key``.

    The sizes of a label's folds thus differ by one at most.  ``key`` must be unique.
    """
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    dealt = with_positions(hashed, [label, "_h", key], "_pos")
    return dealt.withColumn("fold", (F.col("_pos") % folds + 1).cast("int")).drop("_h", "_pos")


def standardise(df: DataFrame, fit: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(x - mean) / sd with mean and population sd of ``fit``; sd 0 or
    undefined becomes 1 and an undefined mean 0."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.avg(F.col(c).cast("double")).alias(f"_m{i}"), F.stddev_pop(F.col(c).cast("double")).alias(f"_s{i}")]
    stats = fit.agg(*aggs)
    j = df.crossJoin(F.broadcast(stats))
    out = []
    for i, c in enumerate(columns):
        mean = F.coalesce(F.col(f"_m{i}"), F.lit(0.0))
        sd = F.when(F.col(f"_s{i}").isNull() | (F.col(f"_s{i}") == 0), F.lit(1.0)).otherwise(F.col(f"_s{i}"))
        out.append(((F.col(c).cast("double") - mean) / sd).alias(c))
    return j.select(*[c for c in df.columns if c not in columns], *out)


def _d(x: str) -> object:
    return F.lit(x).cast("decimal(4,2)")


def rule_score(df: DataFrame) -> DataFrame:
    """Additive rule score (exact decimals) with its label and label text.

    Terms: each entry is (condition, weight); a condition on a null is false.
    """
    c = F.col
    terms = [
        (c("sleep_hours") < 6, "0.22"),
        (c("sleep_hours") > 9, "0.08"),
        (c("smoking_status") == 1, "0.18"),
        (c("age") > 60, "0.08"),
        (c("disease_duration") > 15, "0.12"),
        (c("humidity") > 75, "0.12"),
        (c("air_quality_index") > 100, "0.13"),
        (c("min_temperature") < 10, "0.10"),
        (c("current_pain_score") > 6, "0.18"),
        ((c("bmi") > 30) & (c("sleep_hours") < 6), "0.08"),
        ((c("smoking_status") == 1) & (c("air_quality_index") > 100), "0.08"),
        ((c("days_since_last_episode") < 30) & (c("current_pain_score") > 6), "0.10"),
    ]
    tiered = [
        [(c("bmi") > 30, "0.13"), (c("bmi") < 20, "0.08")],
        [(c("change_in_barometric_pressure") < -10, "0.18"), (c("change_in_barometric_pressure") < -5, "0.10")],
        [(c("days_since_last_episode") < 14, "0.25"), (c("days_since_last_episode") < 30, "0.15"),
         (c("days_since_last_episode") < 60, "0.08")],
        [(c("last_episode_duration") > 14, "0.15"), (c("last_episode_duration") > 7, "0.10"),
         (c("last_episode_duration") > 0, "0.05")],
    ]
    parts = [F.when(cond, _d(w)).otherwise(_d("0")) for cond, w in terms]
    for tiers in tiered:
        expr = None
        for cond, w in tiers:
            expr = F.when(cond, _d(w)) if expr is None else expr.when(cond, _d(w))
        parts.append(expr.otherwise(_d("0")))
    score = parts[0]
    for p in parts[1:]:
        score = score + p
    score = score.cast("decimal(4,2)")
    rule_label = (score > _d("0.55")).cast("int")
    return df.select("row_id", score.alias("score"), rule_label.alias("rule_label"), label_text(rule_label).alias("label_text"))


def band_lookup(df: DataFrame, bands: DataFrame, fallback_mean: float = 27.0) -> DataFrame:
    """Expected BMI by sex and inclusive age band, smallest band id first.

    Bounds and ages may be fractions, and there may be any number of bands; a
    band whose ages are the wrong way round holds none.
    """
    described = bands.select("sex", "age_min", "age_max", F.struct(
        F.col("band_id").cast("bigint").alias("band_id"), F.col("bmi_mean").cast("double").alias("mean"),
        F.col("bmi_sd").cast("double").alias("sd")).alias("_b"))
    first = first_interval(df, described, ["sex"], "age", "age_min", "age_max", "_b").withColumnRenamed("age", "_age")
    rows = df.select("row_id", "age", "sex", F.col("age").cast("double").alias("_age"))
    return rows.join(first, ["sex", "_age"], "left").select(
        "row_id", "age", "sex",
        F.col("_b.band_id").alias("band_id"),
        F.coalesce(F.col("_b.mean"), F.lit(fallback_mean)).alias("expected_bmi"),
        F.col("_b.sd").alias("expected_bmi_sd"),
    )
