"""Build the feature view used for analysis and the CSV snapshot used for modelling."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrate.operators import features
from stayrate.schema import FEATURES
from stayrate.sources.csv_files import read_csv, write_csv
from stayrate.sources.storage import new_run_folder
from stayrate.sources.tables import load

FEATURE_VIEW = "subscriber_features"
PREVIEW_ROWS = 100

_log = logging.getLogger(__name__)


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the subscriber and price index tables in ``data_dir``."""
    return features.build_feature_table(
        load(spark, data_dir, "subscribers"), load(spark, data_dir, "price_index")
    )


def publish(
    accounts: DataFrame,
    price_index: DataFrame,
    name: str = FEATURE_VIEW,
    anchor: features.SnapshotAnchor = features.DEFAULT_ANCHOR,
) -> DataFrame:
    """Create or replace a temporary view of the feature table and return it.

    The view is session-scoped, and its contract means always reflect its current rows. Non-blank,
    non-numeric ``total_charges`` values become null. Their count is logged and the affected rows
    are exposed in a second view, ``<name>_malformed_totals``.
    """
    malformed = features.classify_totals(accounts).filter(
        F.col("status") == "malformed"
    )
    malformed.createOrReplaceTempView(f"{name}_malformed_totals")
    if count := malformed.count():
        _log.warning(
            "%d lifetime totals are not numbers; see %s_malformed_totals", count, name
        )
    features.build_feature_table(
        accounts, price_index, anchor, live=True
    ).createOrReplaceTempView(name)
    return accounts.sparkSession.table(name)


def freeze(table: DataFrame, location: str) -> DataFrame:
    """Overwrite the CSV snapshot of a feature table and read it back."""
    write_csv(table.select(*FEATURES.names), location)
    return read_snapshot(table.sparkSession, location)


def read_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Read a CSV snapshot using the feature table schema."""
    return read_csv(spark, FEATURES, location)


def feature_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the view of cleaned accounts with peer and price index features."""
    return publish(
        load(spark, data_dir, "subscribers"), load(spark, data_dir, "price_index")
    )


def freeze_feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table to a new CSV snapshot and read it back."""
    return freeze(
        load_features(spark, data_dir), new_run_folder(spark, "feature-snapshot")
    )


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ``PREVIEW_ROWS`` feature rows ordered by ``customer_id``."""
    return load_features(spark, data_dir).orderBy("customer_id").limit(PREVIEW_ROWS)


def index_at_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's signup month, CPI at signup and CPI increase since signup."""
    signup_month = features.DEFAULT_ANCHOR.signup_month(F.col("tenure")).alias(
        "signup_month"
    )
    signups = load(spark, data_dir, "subscribers").select(
        "customer_id", "tenure", signup_month
    )
    return features.with_signup_index(signups, load(spark, data_dir, "price_index"))


def peer_charge_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's deviation from the mean monthly charge for its contract type."""
    charges = load(spark, data_dir, "subscribers").select(
        "customer_id", "contract", "monthly_charges"
    )
    return features.with_peer_deviation(charges, features.contract_means(charges))
