"""Evaluation queries for external risk scores and logged cross-validation predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrate.functions.labels import is_labelled, predicted_label
from stayrate.operators import distributions, evaluation, selection
from stayrate.sources.tables import load


def load_scored_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled accounts that have a valid risk ``score``."""
    accounts = load(spark, data_dir, "subscribers").filter(is_labelled())
    return evaluation.join_scores(accounts, load(spark, data_dir, "risk_scores"))


def _load_cv_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cross-validation predictions, deduplicating redelivered rows."""
    return load(spark, data_dir, "cv_scores").distinct()


def attach_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all accounts with risk score and predicted class, both null if there is no valid score."""
    accounts = load(spark, data_dir, "subscribers")
    scores = load(spark, data_dir, "risk_scores")
    return evaluation.join_scores(accounts, scores, "left").select(
        "customer_id",
        "contract",
        "monthly_charges",
        "churn",
        F.col("score").alias("churn_risk_score"),
        predicted_label().alias("predicted_churn"),
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix at the 0.5 threshold, with the MRR in each cell."""
    return evaluation.confusion_cells(load_scored_accounts(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, recall and related metrics at the 0.5 threshold."""
    return evaluation.metrics_at_threshold(load_scored_accounts(spark, data_dir)).drop(
        "tp", "fp", "fn", "tn"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve, with a point at every distinct score."""
    return evaluation.roc_points(load_scored_accounts(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return evaluation.exact_auc(load_scored_accounts(spark, data_dir))


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean log loss of the scores and of a constant-prediction baseline."""
    return evaluation.mean_log_loss(load_scored_accounts(spark, data_dir))


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of the score for each actual class."""
    return distributions.kernel_density(load_scored_accounts(spark, data_dir))


def segment_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC, recall and false-negative MRR by contract and internet service."""
    scored_df = load_scored_accounts(spark, data_dir)
    return evaluation.metrics_by_segment(scored_df, ["contract", "internet_service"])


def risk_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predicted churn, actual churn and lift for each score decile."""
    return evaluation.lift_by_band(load_scored_accounts(spark, data_dir))


def threshold_for_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest threshold with at least 70% recall, with its flagged count and precision."""
    return evaluation.find_threshold_for_recall(load_scored_accounts(spark, data_dir))


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC, sensitivity and specificity per model, hyperparameter setting and fold."""
    return selection.metrics_by_fold(_load_cv_predictions(spark, data_dir)).drop(
        "n_churned"
    )


def best_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model's hyperparameter settings by mean fold AUC and flag the best one."""
    return selection.rank_settings(fold_metrics(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each tuned model's metrics across folds, including models whose fits all failed."""
    folds_df = selection.chosen_folds(fold_metrics(spark, data_dir), keep_failed=True)
    return selection.summarize_folds(folds_df)


def select_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tuned models by median fold AUC, with a champion flag and AUC ratio to the baseline."""
    return selection.rank_models(selection.chosen_folds(fold_metrics(spark, data_dir)))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AUC per model and setting over pooled folds, using sketches to avoid a sort."""
    return evaluation.approx_auc(
        _load_cv_predictions(spark, data_dir), ["model_name", "setting"]
    )
