"""Tests for the out-of-time model backtest over historical snapshots."""

import math

import pytest

from stayrate.models.learners import GradientBoosting
from stayrate.operators.history import deduplicate_snapshots, build_forecast_dataset
from stayrate.plans import history
from stayrate.plans.history_sql import FORECAST_CASES
from stayrate.sources.tables import load
from tests import brute_force
from tests.comparing import assert_rows_equal, run_sql


@pytest.fixture
def inputs(spark, awkward_dir) -> list:
    return [
        load(spark, awkward_dir, name) for name in ("subscriber_history", "price_index")
    ]


def test_forecast_dataset_uses_point_in_time_features(inputs, awkward_dir):
    forecast_df = build_forecast_dataset(
        *inputs, deduplicate_snapshots(inputs[0])
    ).drop("charge_diff_from_avg")
    _, expected = run_sql(
        f"SELECT {', '.join(forecast_df.columns)} FROM ({FORECAST_CASES})", awkward_dir
    )
    assert len(expected) > 50
    assert_rows_equal(forecast_df, expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_backtest_summary_matches_written_predictions(
    spark, inputs, awkward_dir, tmp_path
):
    summary_df = history.backtest(
        *inputs, str(tmp_path), learner=GradientBoosting(trees=3)
    )
    predictions = spark.read.parquet(str(tmp_path)).collect()
    _, train_rows = run_sql(
        f"FROM ({FORECAST_CASES}) WHERE year(next_date) < 2022", awkward_dir
    )
    assert len(train_rows) + len(predictions) == len(
        run_sql(FORECAST_CASES, awkward_dir)[1]
    )

    expected = []
    for snapshot_date in {row.snapshot_date for row in predictions}:
        snapshot_rows = [
            row for row in predictions if row.snapshot_date == snapshot_date
        ]
        snapshot_rows.sort(key=lambda row: (-row.score, row.customer_id))
        churned = [row.churn == "Yes" for row in snapshot_rows]
        n_flagged = math.ceil(len(snapshot_rows) / 4)
        auc = brute_force.auc((row.churn, row.score) for row in snapshot_rows)
        expected.append(
            (
                snapshot_date,
                len(train_rows),
                len(snapshot_rows),
                sum(churned),
                n_flagged,
                sum(churned[:n_flagged]),
                auc,
            )
        )
    assert_rows_equal(summary_df, expected)


def test_backtest_metrics_are_null_without_training_data(inputs, tmp_path):
    early_start_date = history.BACKTEST_START_DATE.replace(year=2000)
    summary_df = history.backtest(*inputs, str(tmp_path), early_start_date)
    assert_rows_equal(
        summary_df.select("train_rows", "caught", "auc").distinct(), [(0, None, None)]
    )


def test_backtest_predicts_future_churn(spark, medium_dir):
    rows = history.forward_churn_backtest(spark, medium_dir).collect()
    assert 0.70 < sum(row.auc for row in rows) / len(rows) < 0.90
    assert sum(row.caught for row in rows) > sum(row.churned for row in rows) / 2
