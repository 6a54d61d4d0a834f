"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stayrate.models import learners
from stayrate.models.learners import PRODUCTION_LEARNER, GradientBoosting, Forest
from stayrate.models.study import Study
from stayrate.plans.training import train
from stayrate.session import build_session
from tests import tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local session with a non-default time zone and locale, to catch reliance on either."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    java_options = [
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -Xmn600m",
        "-Duser.language=de -Duser.country=DE",
        f"-Dderby.stream.error.file={tmp_dir / 'derby.log'}",
    ]
    session = build_session(
        "stayrate tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": " ".join(java_options),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark: SparkSession) -> Iterator:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_values = {}

    def set_conf(name: str, value: str) -> None:
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(settings) -> None:
    """Disable partition coalescing and auto-broadcast joins so tiny inputs run like large ones."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to the test dataset with 700 accounts."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Path to the test dataset with 7,000 accounts, large enough for model evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to small edge-case tables with nulls, ties, duplicates, hot keys and boundary values."""
    return tables.write(
        tmp_path_factory.mktemp("awkward"), **tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a dataset in which every table is empty."""
    return tables.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def fitted_models() -> dict:
    """Session-wide cache of the models fitted through ``shared_fits``."""
    return {}


@pytest.fixture
def shared_fits(monkeypatch: pytest.MonkeyPatch, fitted_models: dict) -> None:
    """Memoize ``Study.fit`` so queries training the same model on the same rows reuse one fit."""
    original_fit = Study.fit

    def cached_fit(study: Study, learner=PRODUCTION_LEARNER):
        key = learner, study.rule, study.train_rows
        if key not in fitted_models:
            fitted_models[key] = original_fit(study, learner)
        return fitted_models[key]

    monkeypatch.setattr(Study, "fit", cached_fit)


@pytest.fixture
def small_learners(monkeypatch: pytest.MonkeyPatch) -> None:
    """Keep every grid search candidate, but use fewer, smaller trees and fewer iterations."""
    original_forest_grid = learners.forest_grid
    logistic_cls = learners.LogisticRegression
    small_boosted_grid = [
        GradientBoosting(gbt.trees // 50, gbt.depth) for gbt in learners.boosted_grid()
    ]

    def small_forest_grid(features: int) -> list[Forest]:
        return [
            Forest(forest.features_per_split, depth=2, trees=3)
            for forest in original_forest_grid(features)
        ]

    monkeypatch.setattr(learners, "boosted_grid", lambda: small_boosted_grid)
    monkeypatch.setattr(learners, "forest_grid", small_forest_grid)
    monkeypatch.setattr(
        learners, "LogisticRegression", lambda **kw: logistic_cls(**kw).setMaxIter(3)
    )


@pytest.fixture(scope="session")
def model_location(
    spark: SparkSession, small_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Path to a small saved gradient-boosted model, for tests that need a trained model."""
    location = str(tmp_path_factory.mktemp("model"))
    train(spark, small_dir, location, GradientBoosting(trees=5))
    return location
