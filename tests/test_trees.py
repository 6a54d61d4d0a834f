"""Tests for block-based tree training, using MLlib as the reference implementation."""

import uuid
from collections.abc import Callable

import numpy as np
import pytest
from pyspark import SparkContext, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from stayrate.models import binning, boosting, forests, learners
from stayrate.models.learners import GradientBoosting, Forest, Logistic
from stayrate.operators.sampling import SplitConfig
from stayrate.sources.storage import materialize

SEED = 42


@pytest.fixture(scope="module")
def training(spark):
    """Synthetic training data in three partitions and three folds, with dense and sparse vectors."""
    rng = np.random.default_rng(0)
    feature_matrix = np.hstack(
        [rng.normal(size=(1_500, 3)), rng.integers(0, 2, (1_500, 4))]
    )
    labels = feature_matrix @ [1, -1, 0.5, 1, -1, 0, 0] > rng.logistic(size=1_500)

    def make_vector(row_index: int):
        nonzero = {
            i: value for i, value in enumerate(feature_matrix[row_index]) if value
        }
        return (
            Vectors.sparse(7, nonzero)
            if row_index % 2
            else Vectors.dense(feature_matrix[row_index])
        )

    rows = [
        (
            make_vector(row_index),
            float(label),
            "Yes" if label else "No",
            row_index % 3 + 1,
        )
        for row_index, label in enumerate(labels)
    ]
    columns = ["features", "label", "churn", "fold"]
    return materialize(spark.sparkContext.parallelize(rows, 3).toDF(columns))


@pytest.fixture(autouse=True)
def several_blocks(monkeypatch):
    monkeypatch.setattr(binning, "BLOCK_ROWS", 800)


def predict_scores(classifier, df) -> list[float]:
    return [row.score for row in learners.predict(classifier, df).collect()]


def count_spark_jobs(spark, action: Callable[[], object]) -> int:
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    return len(context.statusTracker().getJobIdsForGroup(job_group))


def test_forest_job_count_is_independent_of_tree_count(spark, training, monkeypatch):
    monkeypatch.setattr(Forest, "task_histogram_mb", 1)
    small_forest, large_forest = (
        Forest(7, depth=6, trees=num_trees) for num_trees in (2, 200)
    )
    baseline_jobs = count_spark_jobs(spark, lambda: small_forest.fit(training, SEED))
    assert count_spark_jobs(
        spark, lambda: large_forest.fit(training, SEED)
    ) == pytest.approx(baseline_jobs, abs=1)


def test_forest_batch_scores_match_mllib_row_scores(training):
    model = Forest(3, depth=9, trees=12).fit(training, SEED)
    mllib_scores = (
        model.transform(training).select(vector_to_array("probability")[1]).collect()
    )
    assert predict_scores(model, training) == [score for (score,) in mllib_scores]


def test_forest_matches_mllib_within_sampling_noise(training):
    learner = Forest(3, depth=4, trees=300)
    model = learner.fit(training, SEED)
    mllib_model = learner.estimator(SEED).fit(training)
    assert (
        np.abs(
            np.subtract(
                predict_scores(model, training), predict_scores(mllib_model, training)
            )
        ).mean()
        < 0.015
    )
    expected_importances = mllib_model.featureImportances.toArray()
    assert model.featureImportances.toArray() == pytest.approx(
        expected_importances, abs=0.03
    )


def test_forest_is_independent_of_parallelism(training, monkeypatch):
    def fit_and_score(parallelism: int) -> list[float]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        return predict_scores(
            Forest(3, depth=3, trees=25).fit(training, SEED), training
        )

    assert fit_and_score(1) == fit_and_score(5)


def test_sibling_histogram_subtraction_matches_direct_counting(training, monkeypatch):
    learner = Forest(2, depth=7, trees=12)
    subtraction_scores = predict_scores(learner.fit(training, SEED), training)
    monkeypatch.setattr(forests, "_MAX_KEPT_COUNTS", 0)
    assert predict_scores(learner.fit(training, SEED), training) == subtraction_scores


def test_forest_is_unchanged_when_cached_histograms_are_lost(training, monkeypatch):
    learner = Forest(3, depth=3, trees=12)
    scores_with_cache = predict_scores(learner.fit(training, SEED), training)
    monkeypatch.setattr(StorageLevel, "MEMORY_AND_DISK", StorageLevel.NONE)
    assert predict_scores(learner.fit(training, SEED), training) == scores_with_cache


def test_forest_predicts_base_churn_rate_for_constant_features(spark, training):
    constant_features_df = spark.createDataFrame([(Vectors.dense(1, 0),)], ["features"])
    train_df = materialize(
        training.drop("features").crossJoin(F.broadcast(constant_features_df))
    )
    [score] = set(
        predict_scores(Forest(1, depth=2, trees=50).fit(train_df, SEED), train_df)
    )
    assert score == pytest.approx(train_df.agg(F.avg("label")).first()[0], abs=0.01)


def test_block_based_boosting_matches_mllib(spark, training, monkeypatch):
    monkeypatch.setattr(boosting, "_PASSES_PER_CACHE", 5)
    monkeypatch.setattr(boosting, "_PASSES_PER_CHECKPOINT", 10)
    learner = GradientBoosting(trees=7, depth=2)
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    rdd_ids_before = set(get_persistent_rdds())
    model = learner.fit(training, SEED)
    assert set(get_persistent_rdds()) <= rdd_ids_before
    mllib_model = learner.estimator(SEED).fit(training)
    assert predict_scores(model, training) == pytest.approx(
        predict_scores(mllib_model, training), abs=1e-10
    )
    expected_importances = mllib_model.featureImportances.toArray()
    assert model.featureImportances.toArray() == pytest.approx(
        expected_importances, abs=1e-10
    )


def test_wide_feature_bundles_preserve_split_directions_in_large_block():
    bins = np.random.default_rng(0).integers(0, 32, (4, 140_000), np.uint8)
    splits = binning.Splits(
        np.arange(4).repeat(31), np.tile(np.arange(31.0), 4), 140_000, 4
    )
    bundles = binning._bundle_features(bins, splits)
    goes_right = np.unpackbits(splits.sides(bins), axis=1)
    assert len(bundles) == 2
    for bundle in bundles:
        assert np.array_equal(
            ~bundle.goes_left[bundle.codes].T, goes_right[bundle.splits]
        )
