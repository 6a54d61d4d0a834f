"""Discount campaigns, hit lists and dashboard aggregates built on external risk scores."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrate.functions.labels import is_active
from stayrate.operators import campaigns, hit_lists
from stayrate.plans.evaluation import load_scored_accounts
from stayrate.sources.storage import join_path, materialize, new_run_folder
from stayrate.sources.tables import create_dataframe, load, write_parquet

BACKFILL_DATES = (dt.date(2024, 1, 1), dt.date(2024, 1, 31))


def _load_active_scored_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_scored_accounts(spark, data_dir).filter(is_active())


def backfill_hit_lists(
    spark: SparkSession, data_dir: str, first: dt.date, last: dt.date, location: str
) -> DataFrame:
    """Write daily hit lists partitioned by ``run_date`` and return the daily turnover.

    Only partitions from ``first`` to ``last``, inclusive, are overwritten. A partition's contents
    do not depend on the backfill range, but turnover assumes an empty list before ``first``.
    """
    if first > last:
        raise ValueError(f"the first date, {first}, lies after the last, {last}")
    tables = (
        load(spark, data_dir, name)
        for name in ("subscribers", "subscriber_updates", "risk_scores")
    )
    hit_lists_df = materialize(hit_lists.build_daily_hit_lists(*tables, first, last))
    output_df = hit_lists_df.drop("entered", "leaves")
    writer = output_df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(location, mode="overwrite", partitionBy="run_date")

    # Dynamic partition overwrite skips dates with no rows, so clear those to avoid stale data.
    turnover_df = materialize(
        hit_lists.compute_daily_turnover(hit_lists_df, first, last)
    )
    empty_df = create_dataframe(spark, output_df.drop("run_date").schema)
    for row in turnover_df.filter(F.col("listed") == 0).collect():
        write_parquet(empty_df, join_path(location, f"run_date={row.run_date}"))
    return turnover_df


def campaign_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active, high-value, high-risk accounts eligible for the retention discount."""
    accounts = campaigns.filter_eligible_accounts(load(spark, data_dir, "subscribers"))
    return campaigns.price_offers(
        accounts, load(spark, data_dir, "risk_scores")
    ).select(
        "customer_id", "score", "total_charges", "monthly_charges", "monthly_discount"
    )


def top_risk_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top quartile of active accounts by risk score, with rank and cumulative MRR."""
    return campaigns.select_top_risk_fraction(
        _load_active_scored_accounts(spark, data_dir)
    )


def approx_risk_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score cutoff for the top risk quartile of active accounts, without sorting."""
    return campaigns.sketched_cutoff(_load_active_scored_accounts(spark, data_dir))


def threshold_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the discount campaign's cost and revenue saved at three standard thresholds."""
    return campaigns.returns_at_thresholds(load_scored_accounts(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the score threshold that maximizes the discount campaign's net gain."""
    return campaigns.find_most_profitable_threshold(
        load_scored_accounts(spark, data_dir)
    )


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active accounts, flagged counts and expected loss by contract and internet service."""
    return campaigns.risk_cube(
        _load_active_scored_accounts(spark, data_dir), "contract", "internet_service"
    )


def morning_hit_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the January hit lists and return their daily size and turnover."""
    return backfill_hit_lists(
        spark, data_dir, *BACKFILL_DATES, new_run_folder(spark, "hit-lists")
    )
