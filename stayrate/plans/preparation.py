"""Model preprocessing steps, each exposed as a DataFrame for inspection."""

from pyspark.sql import DataFrame, SparkSession

from stayrate.operators import categories, sampling
from stayrate.operators.features import filter_complete_rows, filter_trainable_rows
from stayrate.plans.features import load_features
from stayrate.schema import TEXT_PREDICTORS
from stayrate.sources.storage import materialize
from stayrate.sources.tables import load


def _load_split_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    # The trainable-row filter scans every column, so materialize once for the split's three passes.
    trainable_rows = filter_trainable_rows(load_features(spark, data_dir)).select(
        "customer_id", "churn"
    )
    return sampling.assign_split(materialize(trainable_rows))


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature rows with no missing values, dropping ``customer_id``."""
    return filter_complete_rows(load_features(spark, data_dir)).drop("customer_id")


def factor_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted, indexed levels of each string predictor and the label."""
    accounts = load(spark, data_dir, "subscribers")
    return categories.index_levels(accounts, [*TEXT_PREDICTORS, "churn"])


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a long-format design matrix of numeric and dummy-coded features for trainable rows."""
    return categories.long_design_matrix(
        filter_trainable_rows(load_features(spark, data_dir))
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign trainable rows to a 70/30 train/holdout split, stratified by churn."""
    return _load_split_assignments(spark, data_dir).select(
        "customer_id", "churn", "split"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row a cross-validation fold from 1 to 10, stratified by churn."""
    return _load_split_assignments(spark, data_dir).select(
        "customer_id", "churn", "fold"
    )


def holdout_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark accounts from an earlier study's training set as train and the rest as holdout."""
    accounts = load(spark, data_dir, "subscribers").select("customer_id", "churn")
    return sampling.split_by_membership(accounts, load(spark, data_dir, "cv_scores"))
