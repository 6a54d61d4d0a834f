"""Significance tests and regressions comparing churned and retained accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrate.operators import history, inference, regression
from stayrate.operators.features import with_signup_index
from stayrate.plans.features import load_features
from stayrate.schema import CATEGORICAL_ATTRIBUTES, NUMERIC_PREDICTORS
from stayrate.sources.tables import load


def welch_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on monthly charges by churn class, with a 95% CI for the difference."""
    accounts = load(spark, data_dir, "subscribers")
    return inference.welch_tests(accounts, ["monthly_charges"]).drop("feature")


def numeric_driver_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test for each numeric predictor, including engineered features."""
    results = inference.welch_tests(load_features(spark, data_dir), NUMERIC_PREDICTORS)
    return results.drop("ci_low", "ci_high", "p_label")


def chi_square_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between each categorical attribute and churn."""
    return inference.chi_square_tests(
        load(spark, data_dir, "subscribers"), CATEGORICAL_ATTRIBUTES
    )


def logistic_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate adjusted odds ratios for the five main candidate churn drivers."""
    terms = {
        "tenure": F.col("tenure"),
        "monthly_charges": F.col("monthly_charges"),
        "month_to_month": F.col("contract") == "Month-to-month",
        "fiber_optic": F.col("internet_service") == "Fiber optic",
        "electronic_check": F.col("payment_method") == "Electronic check",
    }
    odds_ratios = regression.compute_odds_ratios(
        load(spark, data_dir, "subscribers"), terms
    )
    return odds_ratios.drop("std_error", "p_value")


def signup_inflation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of signup CPI, later inflation and tenure across snapshots."""
    snapshots = load(spark, data_dir, "subscriber_history").select(
        "row_id", "snapshot_date", "customer_id", "tenure", "contract", "churn"
    )
    tenure = F.col("tenure")
    valid_snapshots = history.deduplicate_snapshots(snapshots).filter(tenure >= 0)
    terms = {
        "cpi_at_signup": F.col("cpi_at_signup"),
        "inflation_point_increase": F.col("inflation_point_increase"),
        "tenure": tenure,
        "early": tenure <= 6,
        "loyal": tenure > 24,
        "month_to_month": F.col("contract") == "Month-to-month",
    }
    snapshots_with_cpi = history.with_snapshot_index(
        valid_snapshots, load(spark, data_dir, "price_index")
    )
    return regression.compute_odds_ratios(snapshots_with_cpi, terms).select(
        "term",
        F.col("accounts").alias("n_rows"),
        *("coefficient", "odds_ratio", "std_error"),
        (F.col("p_value") < inference.ALPHA).alias("significant"),
    )


def single_snapshot_signup_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which signup CPI, inflation and tenure effects are identifiable from one snapshot."""
    accounts_with_cpi = with_signup_index(
        load(spark, data_dir, "subscribers"), load(spark, data_dir, "price_index")
    )
    return regression.estimate_signup_effects(accounts_with_cpi)
