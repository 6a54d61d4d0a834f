"""Churn model training, hyperparameter tuning, model selection and holdout evaluation."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrate.models import learners, validation
from stayrate.models.churn_model import ChurnModel
from stayrate.models.study import Study
from stayrate.operators import distributions, evaluation, selection
from stayrate.operators.features import DEFAULT_ANCHOR, SnapshotAnchor
from stayrate.plans.features import freeze_feature_snapshot
from stayrate.schema import DOUBLE, BOOLEAN, INT, LONG, ROSTER, build_schema
from stayrate.sources.csv_files import read_csv, write_csv
from stayrate.sources.storage import join_path, materialize, new_run_folder
from stayrate.sources.tables import create_dataframe, load, write_tables

CandidateFactory = Callable[[int], list[learners.Learner]]


def load_study(
    spark: SparkSession, data_dir: str, anchor: SnapshotAnchor = DEFAULT_ANCHOR
) -> Study:
    """Load the snapshot in ``data_dir`` as a modelling dataset with a train/holdout split."""
    accounts = load(spark, data_dir, "subscribers")
    price_index = load(spark, data_dir, "price_index")
    return Study.of_accounts(accounts, price_index, anchor=anchor)


def train(
    spark: SparkSession,
    data_dir: str,
    model_location: str,
    learner: learners.Learner = learners.PRODUCTION_LEARNER,
    anchor: SnapshotAnchor = DEFAULT_ANCHOR,
) -> None:
    """Fit a model on the snapshot's training set and save it."""
    load_study(spark, data_dir, anchor).fit(learner).save(model_location)


def bake_off(
    study: Study,
    folder: str,
    candidate_factory: CandidateFactory = learners.full_search,
) -> None:
    """Cross-validate the candidates and save the best model of each type as ``models/<name>``.

    ``candidate_factory`` returns the candidate learners for a given feature count. The tuned
    models' ``fold_metrics``, ``summary`` and ``ranking`` by median AUC are also written to ``folder``.
    """
    search = validation.search(
        study, candidate_factory(len(study.encoder.feature_names))
    )
    write_tables(
        study.rows.sparkSession,
        folder,
        fold_metrics=lambda: search.chosen_folds,
        summary=lambda: selection.summarize_folds(search.chosen_folds),
        ranking=lambda: selection.rank_models(search.chosen_folds),
    )
    search.save_models(join_path(folder, "models"))


def evaluate_holdout(study: Study, model: ChurnModel, folder: str) -> DataFrame:
    """Score the holdout set once, write the diagnostic tables, and return one row of metrics."""
    spark = study.rows.sparkSession
    scored = materialize(
        model.score_features(study.holdout).select(
            "churn", "monthly_charges", F.col("churn_risk_score").alias("score")
        )
    )
    metrics = evaluation.metrics_at_threshold(scored).select(
        F.lit(study.train_rows).cast(LONG).alias("train_rows"),
        F.col("accounts").alias("holdout_rows"),
        (F.col("tp") + F.col("fn")).alias("holdout_churned"),
        *("tp", "fp", "fn", "tn", "accuracy_pct", "recall_pct"),
        evaluation.exact_auc(scored).select("auc").scalar().alias("auc"),
    )
    write_tables(
        spark,
        folder,
        outcome=lambda: metrics,
        score_density=lambda: distributions.kernel_density(scored),
        confusion_matrix=lambda: evaluation.confusion_cells(scored),
        feature_importance=model.top_features,
        roc_curve=lambda: evaluation.roc_points(scored),
    )
    return spark.read.parquet(join_path(folder, "outcome"))


def export_roster(study: Study, model: ChurnModel, location: str) -> DataFrame:
    """Overwrite the dashboard's CSV of scored holdout accounts and read it back."""
    write_csv(model.score_features(study.holdout).select(*ROSTER.names), location)
    return read_csv(study.rows.sparkSession, ROSTER, location)


def _score_model_rows(study: Study, model: ChurnModel) -> DataFrame:
    score = F.col("churn_risk_score").alias("score")
    return model.score_features(study.rows).select(
        "customer_id", "churn", "split", score, "predicted_churn"
    )


def _tune(study: Study, grid: list[learners.Learner], **param_fields: str) -> DataFrame:
    """Grid-search one model type and save the refit; ``param_fields`` maps columns to learner fields."""
    spark = study.rows.sparkSession
    search = validation.search(study, grid)
    search.save_models(new_run_folder(spark, "tuned-models"))
    output_schema = build_schema(
        **dict.fromkeys(param_fields, INT),
        train_rows=LONG,
        mean_auc=DOUBLE,
        sd_auc=DOUBLE,
        chosen=BOOLEAN,
    )
    rows = (
        (
            *(getattr(trial.learner, field) for field in param_fields.values()),
            *(study.train_rows, trial.mean_auc, trial.sd_auc, trial.chosen),
        )
        for trial in search.trials
    )
    return create_dataframe(spark, output_schema, rows)


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the unregularized logistic regression baseline and score the modelling dataset."""
    study = load_study(spark, data_dir)
    return _score_model_rows(study, study.fit(learners.Logistic()))


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest of 500 trees and score the modelling dataset."""
    study = load_study(spark, data_dir)
    forest = learners.Forest.for_width(len(study.encoder.feature_names))
    return _score_model_rows(study, study.fit(forest))


def fit_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the production model, then score the modelling dataset."""
    study = load_study(spark, data_dir)
    model_location = new_run_folder(spark, "model")
    study.fit().save(model_location)
    return _score_model_rows(study, ChurnModel.load(spark, model_location))


def tune_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted model's cross-validated AUC for nine depth and tree count combinations."""
    study = load_study(spark, data_dir)
    return _tune(study, learners.boosted_grid(), tree_depth="depth", trees="trees")


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's cross-validated AUC for three values of ``features_per_split``."""
    study = load_study(spark, data_dir)
    grid = learners.forest_grid(len(study.encoder.feature_names))
    return _tune(study, grid, features_per_split="features_per_split")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production model's ten most important features."""
    return load_study(spark, data_dir).fit().top_features()


def model_bakeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fold metrics of the three tuned models on the feature snapshot, flagging the champion."""
    folder = new_run_folder(spark, "bake-off")
    bake_off(Study.of_features(freeze_feature_snapshot(spark, data_dir)), folder)
    ranking = spark.read.parquet(join_path(folder, "ranking")).select(
        "model_name", "champion"
    )
    fold_metrics = spark.read.parquet(join_path(folder, "fold_metrics"))
    return fold_metrics.join(ranking, "model_name").drop("setting")


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the production model's diagnostic tables and return its holdout metrics."""
    study = load_study(spark, data_dir)
    return evaluate_holdout(study, study.fit(), new_run_folder(spark, "diagnostics"))


def scored_roster_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the holdout accounts with their features and scores, and read the roster back."""
    study = load_study(spark, data_dir)
    return export_roster(study, study.fit(), new_run_folder(spark, "roster"))
