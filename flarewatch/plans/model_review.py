"""Jobs that ask whether the flare model still holds: backtest, drift, a second scoring of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flarewatch.functions.scoring import predicted_class
from flarewatch.functions.time import DEFAULT_DAYS, in_trailing_window
from flarewatch.functions.validation import LABEL, MODEL_FEATURES
from flarewatch.operators import metrics as mt
from flarewatch.operators import model as md
from flarewatch.operators import observations as ob
from flarewatch.operators import training_data as td
from flarewatch.operators.drift import value_drift
from flarewatch.operators.episodes import latest_episodes
from flarewatch.operators.log_parsing import parse_log
from flarewatch.operators.parallel import at_the_same_time
from flarewatch.plans.training import FLARE_PARAMS, load_or_train
from flarewatch.sources.tables import checkpointed, new_run_dir, read_table


def episode_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid request's episode features as the client sent them, beside those that the log gives."""
    requests = ob.valid_rows(read_table(spark, data_dir, "observations")).select(
        "obs_id", "received_at", "user_id", "last_episode_duration", "days_since_last_episode")
    return latest_episodes(requests, read_table(spark, data_dir, "prediction_log"))


def feature_drift(spark: SparkSession, data_dir: str, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    """How far the features of recent valid requests have moved from the training data."""
    recent = read_table(spark, data_dir, "observations").filter(in_trailing_window("received_at", as_of, days))
    return value_drift(read_table(spark, data_dir, "training_rows"), ob.valid_rows(recent), MODEL_FEATURES)


def rescore_prediction_log(spark: SparkSession, data_dir: str, unscored_path: str | None = None) -> DataFrame:
    """Every logged prediction with all features, scored again by the saved model (trained first when none exists).

    The others are written to ``unscored_path``, by default a new folder, with the reason.
    """
    model = load_or_train(spark, data_dir)
    log = parse_log(read_table(spark, data_dir, "prediction_log"))
    missing = F.filter(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in MODEL_FEATURES]), lambda f: f.isNotNull())
    reason = F.when(~F.col("features_ok"), F.lit("features are not a JSON object")).when(
        F.size(missing) > 0, F.concat(F.lit("missing: "), F.array_join(missing, ", ")))
    # Stored, so that each document is parsed once for both parts.
    parsed = f"{new_run_dir(spark, 'parsed_predictions')}/rows"
    log.select("id", "ts", "prediction", "probability", *MODEL_FEATURES, reason.alias("reason")).write.parquet(parsed)
    log = spark.read.parquet(parsed)
    log.filter(F.col("reason").isNotNull()).select("id", "ts", "reason").write.parquet(
        unscored_path or new_run_dir(spark, "unscored_predictions"))
    # The model adds columns of its own named prediction and probability.
    stored = F.struct("id", "ts", "prediction", "probability").alias("stored")
    scored = md.score(model, log.filter(F.col("reason").isNull()).select(stored, *MODEL_FEATURES), ["stored"])
    now = predicted_class(F.col("probability"))
    return scored.select("stored.*", F.col("probability").alias("new_probability"), now.alias("new_prediction"),
                         (now != F.col("stored.prediction")).alias("changed"))


def _numbered_copies(rows: DataFrame) -> DataFrame:
    """The rows spread over tasks by their values and the number of the copy.

    Where a row lands depends on no other row, and copies of one row do not meet in one task.
    """
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    copies = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n")))).drop("_n")
    return copies.repartition("row_id", "_copy").sortWithinPartitions("row_id", "_copy").drop("_copy")


def _test_quarter(rows: DataFrame, start, params: md.BoostingParams) -> DataFrame:
    """Metrics on the quarter that begins at ``start`` of a model that saw only earlier rows."""
    earlier = rows.filter(F.col("collected_on") < F.lit(start))
    test = rows.filter(F.trunc("collected_on", "quarter") == F.lit(start))
    sizes = earlier.agg(F.count(F.lit(1)).alias("training_samples"), F.count_distinct(LABEL).alias("classes")).first()
    share = test.agg(F.count(F.lit(1)).alias("test_samples"), F.avg(F.col(LABEL).cast("double")).alias("flare_share"))
    head = [F.lit(start).alias("quarter_start"), F.lit(sizes.training_samples).cast("bigint").alias("training_samples"),
            "test_samples", "flare_share"]
    names = ["accuracy", "f1_score", "auc"]
    if sizes.classes < 2:
        return share.select(*head, *[F.lit(None).cast("double").alias(n) for n in names])
    medians = checkpointed(td.exact_medians(earlier, MODEL_FEATURES).na.fill(0.0))
    train = checkpointed(_numbered_copies(td.impute_medians(earlier, MODEL_FEATURES, medians)))
    model = md.fit(train, MODEL_FEATURES, LABEL, params)
    scored = md.score(model, td.impute_medians(test, MODEL_FEATURES, medians), [LABEL]).withColumn("part", F.lit("test"))
    found = mt.comparison(scored, ["part"], "probability", LABEL).withColumnRenamed("f1", "f1_score")
    return share.crossJoin(found.select(*names)).select(*head, *names)  # one row each


def backtest_flare_model(spark: SparkSession, data_dir: str, params: md.BoostingParams = FLARE_PARAMS,
                         parallel_fits: int = 4) -> DataFrame:
    """For each quarter but the first, how well a model trained on all earlier rows predicts it.

    A fit is many short jobs, so ``parallel_fits`` quarters are worked on at a time.
    """
    rows = read_table(spark, data_dir, "training_rows").select("row_id", "collected_on", *MODEL_FEATURES, LABEL)
    quarters = rows.select(F.trunc("collected_on", "quarter").alias("start")).dropna().distinct().orderBy("start").collect()
    schema = ("quarter_start date, training_samples bigint, test_samples bigint, flare_share double, accuracy double, "
              "f1_score double, auc double")
    found = at_the_same_time(spark, lambda start: _test_quarter(rows, start, params).first(), [q.start for q in quarters[1:]],
                             parallel_fits)
    return spark.createDataFrame(found, schema)
