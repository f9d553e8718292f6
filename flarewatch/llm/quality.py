"""Quality classifier: evidence of the text, combined with what its site and section are like.

A linear classifier over words and word shapes gives each document a Bayes
factor.  Its prior comes from the pages around it: the rate of its site,
shrunk towards the rate of all documents, and the rate of its section, shrunk
towards that of its site.  How strongly a level is shrunk is estimated from how
much its groups differ beyond chance (empirical Bayes), so sites with few
documents keep close to the global rate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flarewatch.sources.tables import new_run_dir

TARGETS = ("quality", "toxic")
_LIMIT = 1e-6


def shapes(text: Column) -> Column:
    """Tokens reduced to their shape: letters become ``a``, two or more capitals ``A``, a word before itself ``=``."""
    text = F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"(?<!\S)(\S++)(?=\s\1(?!\S))", "=")
    return F.split(F.regexp_replace(F.regexp_replace(text, r"\p{Lu}{2,}+", "\u0001"), r"[\p{L}\p{M}]++", "a"), r"\s+")


def words(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{M}]+")


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_rows: int) -> DataFrame:
    """Shapes, words and labels of at most ``sample_rows`` labelled documents, stored so that fitting reads only them.

    The sample holds the labels whose ``doc_id`` has the smallest hashes; labels with a null are left out.
    """
    chosen = labels.select(F.col("doc_id").cast("long").alias("labelled"), *(F.col(t).cast("double").alias(t) for t in TARGETS)).dropna().orderBy(
        F.xxhash64("labelled"), "labelled", *TARGETS).limit(sample_rows)
    known = docs.select(F.col("doc_id").cast("long").alias("labelled"), shapes(F.col("text")).alias("shapes"),
                        words(F.col("text")).alias("words")).join(F.broadcast(chosen), "labelled")
    folder = new_run_dir(docs.sparkSession, "quality-sample")
    known.write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def fit_classifier(known: DataFrame, vocabulary: int = 1 << 16) -> PipelineModel:
    """Logistic regressions for ``quality`` and ``toxic`` on a labelled sample."""
    few = known.count() < 100  # then a word counts from its first document on

    def regression(target, features, **settings):
        return LogisticRegression(featuresCol=features, labelCol=target, maxIter=50, rawPredictionCol=f"{target}_raw", family="binomial",
                                  probabilityCol=f"{target}_chance", predictionCol=f"{target}_label", **settings)

    return Pipeline(stages=[
        # Quality shows in the share of odd tokens, whatever the length of the text.
        CountVectorizer(inputCol="shapes", outputCol="shape_counts", minDF=1 if few else 5, vocabSize=vocabulary),
        Normalizer(inputCol="shape_counts", outputCol="shape_shares", p=1.0),
        regression("quality", "shape_shares", regParam=0.001),
        # A few words make a text toxic, so what counts is whether they occur; the penalty leaves only such words.
        CountVectorizer(inputCol="words", outputCol="word_flags", minDF=1 if few else 10, vocabSize=vocabulary, binary=True),
        regression("toxic", "word_flags", regParam=0.0005, elasticNetParam=1.0),
    ]).fit(known)


def _log_odds(chance: Column) -> Column:
    chance = F.greatest(F.lit(_LIMIT), F.least(F.lit(1 - _LIMIT), chance))
    return F.log(chance / (1 - chance))


def shrunk_rates(scored: DataFrame, levels: Sequence[str], folder: str) -> tuple[dict[str, float], DataFrame]:
    """Overall rate of each target, and its rate in each group of all ``levels``, each level shrunk towards the one above it.

    The weight of the upper rate is the number of documents that it counts
    for: the variance of single documents over the variance between groups.
    Groups are counted once and kept in tables under ``folder``.
    """
    spark = scored.sparkSession
    scored.groupBy(*levels).agg(F.count("*").alias("n"), *(F.sum(t).alias(t) for t in TARGETS)).write.parquet(f"{folder}/groups")
    counts = spark.read.parquet(f"{folder}/groups")
    total = counts.agg(F.sum("n").alias("n"), *(F.sum(t).alias(t) for t in TARGETS)).first()
    overall = {t: (total[t] or 0.0) / max(total["n"] or 0, 1) for t in TARGETS}
    found = None
    for depth in range(1, len(levels) + 1):
        keys = list(levels[:depth])
        groups = counts.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in ("n", *TARGETS)))
        if found is None:
            groups = groups.select("*", *(F.lit(overall[t]).alias(f"{t}_above") for t in TARGETS))
        else:
            groups = groups.join(found.withColumnsRenamed({k: f"_{k}" for k in keys[:-1]} | {f"{t}_rate": f"{t}_above" for t in TARGETS}),
                                 same_values(keys[:-1])).drop(*(f"_{k}" for k in keys[:-1]))
        spread = {t: F.col(f"{t}_above") * (1 - F.col(f"{t}_above")) for t in TARGETS}
        sums = groups.agg(
            *(F.sum(F.col("n") * (F.col(t) / F.col("n") - F.col(f"{t}_above")) ** 2 - spread[t]).alias(f"{t}_excess") for t in TARGETS),
            *(F.sum(F.col("n") * spread[t]).alias(f"{t}_spread") for t in TARGETS)).first()
        rates = []
        for t in TARGETS:
            excess, within = sums[f"{t}_excess"] or 0.0, sums[f"{t}_spread"] or 0.0
            weight = min(1e6, max(1.0, within / excess)) if excess > 0 else 1e6
            rates.append(((F.col(t) + weight * F.col(f"{t}_above")) / (F.col("n") + weight)).alias(f"{t}_rate"))
        groups.select(*keys, *rates).write.parquet(f"{folder}/level={depth}")
        found = spark.read.parquet(f"{folder}/level={depth}")
    return overall, found


def same_values(names: Sequence[str]) -> Column:
    """Whether columns equal those of the same name with an underscore before it; null equals null."""
    same = F.lit(True)
    for name in names:
        same = same & F.col(name).eqNullSafe(F.col(f"_{name}"))
    return same


def score_documents(docs: DataFrame, labels: DataFrame, levels: Sequence[str] = ("source", "lang"),
                    columns: Sequence[str] | None = None, sample_rows: int = 20_000) -> DataFrame:
    """Add ``quality``, ``toxicity`` (posterior chances) and ``accepted`` to every row of ``docs``.

    ``levels`` name the site and, inside it, its sections; null is a group of
    its own.  ``columns`` are the columns of ``docs`` to return, by default
    all; those named like an added one are replaced.  A document is accepted
    when it is more likely good than not and not more likely toxic than not.
    Null and empty texts are scored like texts without words.  With fewer than
    two labelled documents there is no evidence, and everything is accepted.
    """
    added = ["quality", "toxicity", "accepted"]
    columns = [c for c in (columns or docs.columns) if c not in added]
    spark = docs.sparkSession
    known = labelled_sample(docs, labels, sample_rows)
    if len(known.take(2)) < 2:
        return docs.select(*columns, F.lit(0.5).alias("quality"), F.lit(0.0).alias("toxicity"), F.lit(True).alias("accepted"))
    model = fit_classifier(known)

    folder = new_run_dir(spark, "quality")
    carried = docs.select(F.struct(*columns).alias("row"), *(F.col(c).alias(f"level{i}") for i, c in enumerate(levels)),
                          shapes(F.col("text")).alias("shapes"), words(F.col("text")).alias("words"))
    chance = {target: vector_to_array(f"{target}_chance")[1].alias(target) for target in TARGETS}
    names = [f"level{i}" for i in range(len(levels))]
    model.transform(carried).select("row", *names, *chance.values()).write.parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores")

    overall, rates = shrunk_rates(scored, names, f"{folder}/rates")
    rates = rates.withColumnsRenamed({n: f"_{n}" for n in names})

    def posterior(target):
        odds = _log_odds(F.col(target)) - _log_odds(F.lit(overall[target])) + _log_odds(F.col(f"{target}_rate"))
        return 1 / (1 + F.exp(-odds))

    quality, toxicity = posterior("quality"), posterior("toxic")
    return scored.join(rates, same_values(names)).select(
        "row.*", quality.alias("quality"), toxicity.alias("toxicity"), ((quality >= 0.5) & (toxicity < 0.5)).alias("accepted"))
