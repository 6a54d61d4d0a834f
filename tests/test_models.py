"""Test model training, cross-validation, persistence and evaluation."""

import statistics
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.linalg import DenseVector
from pyspark.sql import functions as F

from stayrate.models import encoder, learners
from stayrate.models.churn_model import ChurnModel
from stayrate.models.learners import GradientBoosting, Forest, Logistic
from stayrate.models.study import Study
from stayrate.operators.categories import long_design_matrix
from stayrate.operators.sampling import SplitConfig
from stayrate.plans import preparation, training
from stayrate.plans.features import freeze_feature_snapshot
from stayrate.plans.preparation_sql import DESIGN_MATRIX, MODEL_ROWS
from stayrate.sources.tables import load
from tests import brute_force
from tests.comparing import assert_rows_equal, run_sql


@pytest.fixture(scope="module")
def study(spark, awkward_dir) -> Study:
    accounts_df, index_df = (
        load(spark, awkward_dir, name) for name in ("subscribers", "price_index")
    )
    return Study.of_accounts(accounts_df, index_df, SplitConfig(folds=2))


@pytest.fixture
def rows(study):
    with study.training() as encoded_df:
        yield encoded_df


@pytest.fixture(scope="module")
def medium_split(spark, medium_dir) -> set[tuple]:
    return set(preparation.stratified_split(spark, medium_dir).collect())


def get_scores_by_customer(model: ChurnModel, study: Study) -> dict[str, float]:
    scored_df = model.score_features(study.rows)
    return dict(scored_df.select("customer_id", "churn_risk_score").collect())


def is_good(auc: float) -> bool:
    """Return whether the AUC is well above chance but not high enough to indicate label leakage."""
    return 0.75 < auc < 0.90


def test_feature_vectors_match_design_matrix(study, awkward_dir):
    feature_names = study.encoder.feature_names
    encoded_df = study.encoder.encode(study.rows)
    entries = [
        (key, name, value)
        for key, vector in encoded_df.select("customer_id", "features").collect()
        for name, value in zip(feature_names, vector.toArray().tolist(), strict=True)
        if value or "=" not in name
    ]
    assert_rows_equal(entries, run_sql(DESIGN_MATRIX, awkward_dir)[1])


def test_dense_encoding_matches_lookup_encoding(study, monkeypatch):
    invalid_values = {
        "gender": F.lit("never seen"),
        "contract": F.lit(None),
        "tenure": F.lit(None),
    }
    combined_df = study.rows.union(study.rows.withColumns(invalid_values))
    dense_vectors = [
        row.features for row in study.encoder.encode(combined_df).collect()
    ]
    monkeypatch.setattr(encoder, "MAX_DENSE_DUMMIES", 0)
    lookup_vectors = [
        row.features for row in study.encoder.encode(combined_df).collect()
    ]
    assert all(isinstance(vector, DenseVector) for vector in dense_vectors)
    assert sorted(map(list, dense_vectors)) == sorted(
        list(vector.toArray()) for vector in lookup_vectors
    )


def test_one_hot_encoding_keeps_baseline_levels(study):
    assert (
        long_design_matrix(study.rows, drop_baseline=False).count()
        == 23 * study.rows.count()
    )


def test_fit_handles_high_cardinality_category(spark, medium_dir):
    accounts_df, index_df = (
        load(spark, medium_dir, name) for name in ("subscribers", "price_index")
    )
    wide_study = Study.of_accounts(
        accounts_df.withColumn("gender", F.col("customer_id")), index_df
    )
    vector = wide_study.encoder.encode(wide_study.rows).first().features
    assert len(vector) > 5_000 and len(vector.values) <= 23

    unseen_df = wide_study.holdout.limit(1).withColumn("gender", F.lit("never seen"))
    for learner in (Logistic(), GradientBoosting(trees=2)):
        scored_df = wide_study.fit(learner).score_features(
            wide_study.holdout.union(unseen_df)
        )
        counts_df = scored_df.groupBy("scored", F.isnotnull("churn_risk_score")).count()
        assert_rows_equal(
            counts_df, [(True, True, wide_study.holdout.count()), (False, False, 1)]
        )


def test_training_requires_both_classes(spark, empty_dir):
    with pytest.raises(ValueError, match="both classes"):
        training.load_study(spark, empty_dir)


def test_frozen_snapshot_produces_same_folds(spark, small_dir):
    studies = [
        training.load_study(spark, small_dir),
        Study.of_features(freeze_feature_snapshot(spark, small_dir)),
    ]
    direct_folds, frozen_folds = (
        s.rows.select("customer_id", "fold").collect() for s in studies
    )
    assert_rows_equal(frozen_folds, direct_folds)


def test_fit_is_independent_of_holdout_and_partitioning(study):
    total_charges = F.when(F.col("split") == "train", F.col("total_charges")).otherwise(
        -1
    )
    altered_study = replace(
        study, rows=study.rows.withColumn("total_charges", total_charges).repartition(5)
    )
    expected, actual = (
        get_scores_by_customer(s.fit(GradientBoosting(trees=3)), study)
        for s in (study, altered_study)
    )
    assert expected == actual


def test_fit_is_independent_of_core_count(spark, medium_dir, monkeypatch, settings):
    def fit_and_score(cores: int) -> dict[str, float]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        settings("spark.sql.shuffle.partitions", str(cores))
        medium_study = training.load_study(spark, medium_dir)
        with medium_study.training() as train_df:
            assert train_df.rdd.getNumPartitions() == 2
            return get_scores_by_customer(
                medium_study.fit_to(train_df, Forest(6, trees=5)), medium_study
            )

    assert fit_and_score(1) == fit_and_score(13)


def test_truncated_boosted_model_matches_fit_with_fewer_trees(study):
    full_model = study.fit(GradientBoosting(trees=6))
    small_model = study.fit(GradientBoosting(trees=3))
    truncated_model = replace(
        full_model,
        classifier=learners.truncate_model(
            full_model.classifier, GradientBoosting(trees=3)
        ),
    )
    assert (
        get_scores_by_customer(truncated_model, study)
        == get_scores_by_customer(small_model, study)
        != get_scores_by_customer(full_model, study)
    )


@pytest.mark.usefixtures("shared_fits")
def test_forest_has_500_trees_with_full_size_bootstrap_samples(spark, medium_dir):
    medium_study = training.load_study(spark, medium_dir)
    forest = medium_study.fit(
        Forest.for_width(len(medium_study.encoder.feature_names))
    ).classifier
    assert (
        isinstance(forest, RandomForestClassificationModel)
        and forest.getNumTrees == 500
    )
    sample_sizes = [
        tree.rootNode().impurityStats().count() for tree in forest._java_obj.trees()
    ]
    assert medium_study.train_rows > 2_000
    assert sample_sizes == pytest.approx([medium_study.train_rows] * 500, rel=0.1)


def test_boosting_grid_requires_one_fit_per_depth():
    grid = learners.full_search(features=34)
    required_fits = {learners.find_covering_learner(learner, grid) for learner in grid}
    assert len(grid) == 13
    forests = [
        Forest(features_per_split, depth=6) for features_per_split in (2, 18, 34)
    ]
    assert required_fits == {
        Logistic(),
        *forests,
        *(GradientBoosting(150, depth) for depth in (1, 2, 3)),
    }


def test_save_and_load_preserves_scores_for_each_version(spark, study, tmp_path):
    with pytest.raises(FileNotFoundError):
        ChurnModel.load(spark, str(tmp_path))
    (tmp_path / "version-9" / "classifier").mkdir(parents=True)
    for learner in (GradientBoosting(trees=3), Forest(4, trees=5)):
        model = study.fit(learner)
        model.save(str(tmp_path))
        loaded_model = ChurnModel.load(spark, str(tmp_path))
        assert (loaded_model.encoder, loaded_model.anchor) == (
            study.encoder,
            study.anchor,
        )
        assert get_scores_by_customer(loaded_model, study) == get_scores_by_customer(
            model, study
        )


@pytest.mark.parametrize(
    "query", [training.fit_logistic, training.fit_forest, training.fit_boosted]
)
@pytest.mark.usefixtures("shared_fits")
def test_holdout_auc_is_in_expected_range(spark, medium_dir, medium_split, query):
    rows = query(spark, medium_dir).collect()
    assert len(rows) == len(medium_split) and {row[:3] for row in rows} == medium_split
    assert all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.predicted_churn == ("Yes" if row.score > 0.5 else "No") for row in rows
    )
    assert is_good(
        brute_force.auc((r.churn, r.score) for r in rows if r.split == "holdout")
    )


def test_logistic_fit_converges_with_collinear_features(spark, small_dir):
    rows = training.fit_logistic(spark, small_dir).filter("split = 'train'").collect()
    entries = {
        (key, name): value for key, name, value in run_sql(DESIGN_MATRIX, small_dir)[1]
    }
    feature_names = {name for _, name in entries}
    design = np.array(
        [
            [1, *(entries.get((r.customer_id, n), 0) for n in feature_names)]
            for r in rows
        ]
    )
    churned = np.array([row.churn == "Yes" for row in rows])
    loss = -np.log(
        [row.score if row.churn == "Yes" else 1 - row.score for row in rows]
    ).mean()
    assert loss == pytest.approx(brute_force.min_log_loss(design, churned), abs=0.002)


@pytest.mark.usefixtures("shared_fits")
def test_top_features_include_contract_and_tenure(spark, medium_dir):
    rows = training.feature_importance(spark, medium_dir).collect()
    columns = [row.feature.partition("=")[0] for row in rows]
    importances = [row.importance for row in rows]
    assert [row.importance_rank for row in rows] == list(range(1, 11))
    assert (
        importances == sorted(importances, reverse=True) and 0.5 < sum(importances) <= 1
    )
    assert {"contract", "avg_contract_monthly"} & set(columns)
    assert {"tenure", "cpi_at_signup", "inflation_point_increase"} & set(columns)
    assert "gender" not in columns[:5]


@pytest.mark.usefixtures("shared_fits")
def test_scored_roster_matches_holdout_evaluation(spark, medium_dir, medium_split):
    roster = training.scored_roster_export(spark, medium_dir).collect()
    holdout_ids = {key for key, _, split in medium_split if split == "holdout"}
    _, model_rows = run_sql(MODEL_ROWS, medium_dir)
    assert_rows_equal(
        [row[:25] for row in roster],
        [row for row in model_rows if row[0] in holdout_ids],
    )

    confusion_counts = Counter((row.predicted_churn, row.churn) for row in roster)
    tp, fp, fn, tn = (
        confusion_counts[p, a] for p in ("Yes", "No") for a in ("Yes", "No")
    )
    auc = brute_force.auc((row.churn, row.churn_risk_score) for row in roster)
    counts = len(model_rows) - len(roster), len(roster), tp + fn
    metrics = 100 * (tp + tn) / len(roster), 100 * tp / (tp + fn), auc
    assert_rows_equal(
        training.holdout_evaluation(spark, medium_dir),
        [(*counts, tp, fp, fn, tn, *metrics)],
    )
    assert is_good(auc)


@pytest.mark.slow
@pytest.mark.parametrize("query", [training.tune_boosted, training.tune_forest])
def test_tuning_selects_best_setting_from_full_grid(
    spark, medium_dir, medium_split, query
):
    _, [(num_features,)] = run_sql(
        f"SELECT count(DISTINCT feature) FROM ({DESIGN_MATRIX})", medium_dir
    )
    grids = {
        training.tune_boosted: [
            (depth, trees) for depth in (1, 2, 3) for trees in (50, 100, 150)
        ],
        training.tune_forest: [(2,), ((num_features + 2) // 2,), (num_features,)],
    }
    rows = query(spark, medium_dir).collect()
    best = max(rows, key=lambda row: row.mean_auc)
    assert sorted(row[:-4] for row in rows) == grids[query]
    assert {row.train_rows for row in rows} == {
        sum(row[2] == "train" for row in medium_split)
    }
    assert [row for row in rows if row.chosen] == [best] and is_good(best.mean_auc)
    assert all(0 < row.sd_auc < 0.1 for row in rows)


@pytest.mark.slow
def test_bakeoff_compares_three_models_on_same_folds(spark, medium_dir):
    folds_df = preparation.stratified_folds(spark, medium_dir).dropna()
    fold_counts = (
        folds_df.groupBy("fold")
        .agg(F.count("*"), F.count_if(F.col("churn") == "Yes"))
        .collect()
    )
    rows = training.model_bakeoff(spark, medium_dir).collect()
    median_aucs = {}
    for name in ("Logistic", "RandomForest", "GBM"):
        model_results = [row for row in rows if row.model_name == name]
        assert_rows_equal([row[1:4] for row in model_results], fold_counts)
        median_aucs[name] = statistics.median(row.auc for row in model_results)
    assert all(map(is_good, median_aucs.values()))
    assert all(
        row.champion == (row.model_name == max(median_aucs, key=median_aucs.get))
        for row in rows
    )
