"""Classifier evaluation over long prediction tables, grouped by model.

Input rows carry a group key (model kind, feature set, ...), a score and a
0/1 label.  Confusion counts are one grouped aggregate.  The exact ROC AUC
groups equal scores first and takes, for each score, the number of
negatives ranked below it from a distributed running total, so no group of
rows is ever sorted inside a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flarewatch.functions.scoring import safe_ratio
from flarewatch.operators.ordering import running_total_before
from flarewatch.sources.tables import checkpointed


def label_by_key(scores: DataFrame, labelled: DataFrame, key: str, label: str) -> DataFrame:
    """Attach each score row's label by key; unmatched rows are left out.

    ``labelled`` may hold identical copies of a row; one label per key is kept
    (a partial aggregate, so a heavily copied key costs one row per partition).
    """
    labels = labelled.select(key, label).dropDuplicates([key])
    return scores.join(labels, key)


def confusion(df: DataFrame, groups: Sequence[str], score: str = "score", label: str = "label",
              threshold: float = 0.5) -> DataFrame:
    """tp, fp, tn, fn and accuracy, precision, recall, F1 per group
    (predicted 1 iff score > threshold; zero denominators give 0.0)."""
    pred = F.col(score) > F.lit(threshold)
    pos = F.col(label) == 1
    counts = df.groupBy(*groups).agg(
        F.count_if(pred & pos).alias("tp"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & ~pos).alias("tn"),
        F.count_if(~pred & pos).alias("fn"),
    )
    return _rates(counts, groups)


def _rates(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return counts.select(
        *groups, "tp", "fp", "tn", "fn",
        safe_ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"),
        safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def class_report(conf: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support with macro and weighted averages."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    p1, r1, f1_1 = safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn), safe_ratio(2 * tp, 2 * tp + fp + fn)
    p0, r0, f1_0 = safe_ratio(tn, tn + fn), safe_ratio(tn, tn + fp), safe_ratio(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("bigint").alias("support"))

    def weighted(a, b):
        return safe_ratio(a * s0 + b * s1, n)

    return conf.select(
        *groups,
        F.inline(
            F.array(
                row("0", p0, r0, f1_0, s0),
                row("1", p1, r1, f1_1, s1),
                row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
                row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), n),
            )
        ),
    )


def roc_auc(df: DataFrame, groups: Sequence[str], score: str = "score", label: str = "label",
            num_partitions: int | None = None) -> DataFrame:
    """Exact ROC AUC per group: share of (positive, negative) pairs ranked
    correctly, ties one half; null when a class is absent."""
    return _auc(_score_counts(df, groups, score, label), groups, score, num_partitions)


def _score_counts(df: DataFrame, groups: Sequence[str], score: str, label: str) -> DataFrame:
    """Positive and negative rows for each distinct score of each group."""
    return df.groupBy(*groups, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )


def _auc(per_score: DataFrame, groups: Sequence[str], score: str, num_partitions: int | None = None) -> DataFrame:
    ranked = running_total_before(per_score, groups, [score], "_neg", "_neg_below", num_partitions)
    contrib = F.col("_pos") * (F.col("_neg_below") + F.col("_neg") * F.lit(0.5))
    sums = ranked.groupBy(*groups).agg(
        F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"), F.sum(contrib).alias("_hits")
    )
    return sums.select(
        *groups,
        F.col("n_pos").cast("bigint").alias("n_pos"),
        F.col("n_neg").cast("bigint").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_hits") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"),
    )


def comparison(df: DataFrame, groups: Sequence[str], score: str = "score", label: str = "label",
               threshold: float = 0.5) -> DataFrame:
    """Accuracy, precision, recall, F1 and AUC side by side per group.

    All of them come from stored counts per score, so ``df`` is computed once.
    """
    per_score = checkpointed(_score_counts(df, groups, score, label))
    above = F.col(score) > F.lit(threshold)

    def rows(condition, counted):
        return F.sum(F.when(condition, F.col(counted)).otherwise(0))

    conf = _rates(per_score.groupBy(*groups).agg(
        rows(above, "_pos").alias("tp"), rows(above, "_neg").alias("fp"),
        rows(~above, "_neg").alias("tn"), rows(~above, "_pos").alias("fn")), groups)
    auc = _auc(per_score, groups, score)
    return conf.join(auc, list(groups), "left").select(
        *groups, (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias("n"),
        "accuracy", "precision", "recall", "f1", "auc",
    )
