"""Test the full 10-fold grid searches, using small models in place of the full-size ones."""

import statistics

import pytest
from pyspark.sql import functions as F

from stayrate.models.churn_model import ChurnModel
from stayrate.plans import preparation, training
from stayrate.plans.preparation_sql import DESIGN_MATRIX
from tests import tables
from tests.comparing import assert_rows_equal, run_sql

pytestmark = pytest.mark.usefixtures("small_learners")


@pytest.fixture
def output(monkeypatch, tmp_path):
    monkeypatch.setattr(training, "new_run_folder", lambda *_: str(tmp_path / "output"))
    return tmp_path / "output"


def test_tune_boosted_selects_simplest_model_on_tie(spark, tmp_path, output):
    accounts = [
        tables.make_account(f"A-{n}", senior_citizen=n % 2, churn=("No", "Yes")[n % 2])
        for n in range(400)
    ]
    data_dir = tables.write(
        tmp_path, subscribers=accounts, price_index=tables.make_price_index_rows(3)
    )
    grid = [(depth, trees) for depth in (1, 2, 3) for trees in (1, 2, 3)]
    expected = [(*setting, 280, 1.0, 0.0, setting == (1, 1)) for setting in grid]
    assert_rows_equal(training.tune_boosted(spark, data_dir), expected)
    assert ChurnModel.load(spark, str(output / "GBM")).classifier.getNumTrees == 1


def test_tune_forest_refits_best_model(spark, small_dir, output):
    _, [(num_features,)] = run_sql(
        f"SELECT count(DISTINCT feature) FROM ({DESIGN_MATRIX})", small_dir
    )
    rows = sorted(training.tune_forest(spark, small_dir).collect())
    best = max(rows, key=lambda row: row.mean_auc)
    assert [row.features_per_split for row in rows] == [
        2,
        (num_features + 2) // 2,
        num_features,
    ]
    assert [row for row in rows if row.chosen] == [best]
    refit_model = ChurnModel.load(spark, str(output / "RandomForest")).classifier
    assert refit_model.getFeatureSubsetStrategy() == str(best.features_per_split)


def test_bakeoff_uses_same_folds_and_writes_summary(spark, small_dir, output):
    folds_df = preparation.stratified_folds(spark, small_dir).dropna()
    fold_counts = (
        folds_df.groupBy("fold")
        .agg(F.count("*"), F.count_if(F.col("churn") == "Yes"))
        .collect()
    )
    rows = training.model_bakeoff(spark, small_dir).collect()
    median_aucs = {}
    for name in ("GBM", "Logistic", "RandomForest"):
        model_results = [row for row in rows if row.model_name == name]
        assert_rows_equal([row[1:4] for row in model_results], fold_counts)
        median_aucs[name] = statistics.median(row.auc for row in model_results)
        assert ChurnModel.load(spark, str(output / "models" / name)).name == name
    assert all(
        row.champion == (row.model_name == max(median_aucs, key=median_aucs.get))
        for row in rows
    )
    summary_df = spark.read.parquet(str(output / "summary")).filter("metric = 'auc'")
    assert_rows_equal(summary_df.select("model_name", "middle"), median_aucs.items())
