"""Historical analysis: revenue movements, model backtesting and predictor drift."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrate.functions.labels import CLASSES, is_active, is_churned
from stayrate.functions.measures import ceil_fraction
from stayrate.models.encoder import Encoder
from stayrate.models.learners import PRODUCTION_LEARNER, Learner, predict
from stayrate.models.study import cached_training_set
from stayrate.operators import drift, evaluation, features, history
from stayrate.operators.campaigns import DEFAULT_TOP_FRACTION
from stayrate.operators.ordering import running_totals
from stayrate.operators.sampling import SEED
from stayrate.plans.ingestion import subscriber_upsert
from stayrate.schema import DATE, DOUBLE, LONG
from stayrate.sources.storage import new_run_folder
from stayrate.sources.tables import load, stored

BACKTEST_START_DATE = dt.date(2022, 1, 1)


def backtest(
    snapshots: DataFrame,
    price_index: DataFrame,
    location: str,
    test_from: dt.date = BACKTEST_START_DATE,
    learner: Learner = PRODUCTION_LEARNER,
) -> DataFrame:
    """Train on outcomes observed before ``test_from`` and evaluate on the remaining ones.

    The scored rows overwrite the table at ``location``. Returns, per snapshot, the number of
    accounts that subsequently churned, how many of those were in the top risk quartile
    (``caught``), and the AUC. The last two are null unless the training set has both classes.
    """
    spark = snapshots.sparkSession
    deduplicated = stored(
        history.deduplicate_snapshots(snapshots),
        new_run_folder(spark, "corrected-history"),
    )
    dataset = history.build_forecast_dataset(snapshots, price_index, deduplicated)
    dataset = stored(dataset, new_run_folder(spark, "forecast-cases"))
    is_train = F.col("next_date") < F.lit(test_from.isoformat()).cast(DATE)
    train = dataset.filter(is_train)
    test = dataset.filter(~is_train)

    class_counts = [count for _, count in train.groupBy("churn").count().collect()]
    has_both_classes = len(class_counts) == len(CLASSES)
    scored = test.withColumn("score", F.lit(None).cast(DOUBLE))
    if has_both_classes:
        encoder = Encoder.fit(train)
        train_with_hash = train.withColumn(
            "draw", F.xxhash64("snapshot_date", "customer_id")
        )
        with cached_training_set(
            train_with_hash, sum(class_counts), encoder
        ) as training_set:
            scored = predict(learner.fit(training_set, SEED), encoder.encode(test))
    scored = stored(
        scored.select("snapshot_date", "customer_id", "score", "churn"), location
    )

    group_cols = ["snapshot_date"]
    ranked = running_totals(
        scored, [F.desc("score"), "customer_id"], {"place": F.lit(1)}, group_cols
    )
    is_flagged = F.col("place") <= ceil_fraction(
        F.col("place_total"), DEFAULT_TOP_FRACTION
    )
    summary = ranked.groupBy(group_cols).agg(
        F.lit(sum(class_counts)).cast(LONG).alias("train_rows"),
        F.count("*").alias("accounts"),
        F.count_if(is_churned()).alias("churned"),
        F.count_if(is_flagged).alias("flagged"),
        F.when(F.lit(has_both_classes), F.count_if(is_flagged & is_churned())).alias(
            "caught"
        ),
    )
    return summary.join(
        evaluation.exact_auc(scored, group_cols).select(*group_cols, "auc"), group_cols
    )


def forward_churn_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a churn model trained on pre-2022 outcomes against each later snapshot."""
    tables = (
        load(spark, data_dir, name) for name in ("subscriber_history", "price_index")
    )
    return backtest(*tables, new_run_folder(spark, "backtest"))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new, expansion, contraction and lost MRR between consecutive snapshots."""
    return history.compute_revenue_movements(
        load(spark, data_dir, "subscriber_history")
    )


def predictor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each predictor's drift for active accounts after applying the change feed."""
    snapshot = load(spark, data_dir, "subscribers")
    price_index = load(spark, data_dir, "price_index")
    baseline_means = features.contract_means(snapshot)
    baseline, current = (
        features.with_features(
            accounts.filter(is_active()), price_index, baseline_means
        )
        for accounts in (snapshot, subscriber_upsert(spark, data_dir))
    )
    return drift.compute_drift_distances(baseline, current)
