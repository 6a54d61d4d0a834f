"""Data quality checks to run on the staged tables before analysis."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrate.operators import features, profiling
from stayrate.sources.tables import load, get_table_path


def _union_table_reports(report: Callable[[str], DataFrame], *tables: str) -> DataFrame:
    reports = (
        report(name).select(F.lit(name).alias("table_name"), "*") for name in tables
    )
    return reduce(DataFrame.union, reports)


def inspect_raw_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both raw input tables: shape, column names, types and sample values."""

    def describe_table(name: str) -> DataFrame:
        return profiling.describe_columns(
            spark.read.parquet(get_table_path(data_dir, name))
        )

    return _union_table_reports(describe_table, "subscribers", "price_index")


def missing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, non-null IDs and blank ``total_charges`` in the snapshot and the change feed."""

    def audit_table(name: str) -> DataFrame:
        return profiling.count_missing(load(spark, data_dir, name))

    return _union_table_reports(audit_table, "subscribers", "subscriber_updates")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn label distribution, including invalid and null labels."""
    return profiling.value_shares(load(spark, data_dir, "subscribers"), "churn")


def dictionary_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each snapshot value that violates the data dictionary."""
    accounts = load(spark, data_dir, "subscribers")
    return profiling.rule_violations(accounts, profiling.account_rules())


def clean_total_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``total_charges`` as a decimal, distinguishing blank from malformed values."""
    return features.classify_totals(load(spark, data_dir, "subscribers"))


def index_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report signup months with no index value and the accounts this excludes from modelling."""
    return features.find_index_gaps(
        load(spark, data_dir, "subscribers"), load(spark, data_dir, "price_index")
    )
