"""Test queries on small tables against hand-calculated results."""

import datetime as dt
from decimal import Decimal

import pytest

from stayrate.plans import campaigns, evaluation, exploration, history
from tests import tables
from tests.comparing import assert_rows_equal
from tests.tables import make_account, update


@pytest.fixture(scope="module")
def scored_dir(tmp_path_factory) -> str:
    rows = [
        ("A", 0.9, "Yes", 100, "Month-to-month", "Fiber optic", 1),
        ("B", 0.8, "No", 80, "Month-to-month", "Fiber optic", 2),
        ("C", 0.6, "Yes", 60, "Month-to-month", "Fiber optic", 2),
        ("D", 0.4, "No", 200, "Two year", "DSL", 5),
        ("E", 0.2, "Yes", 20, "Two year", "DSL", 3),
    ]
    columns = ("churn", "monthly_charges", "contract", "internet_service", "tenure")
    return tables.write(
        tmp_path_factory.mktemp("scored"),
        subscribers=[
            make_account(key, **dict(zip(columns, values))) for key, _, *values in rows
        ],
        risk_scores=[{"customer_id": key, "score": score} for key, score, *_ in rows],
    )


@pytest.fixture(scope="module")
def logged_dir(tmp_path_factory) -> str:
    """Write CV scores with one churned and one retained account per fold (AUC is 1, 0.5 or 0)."""
    correct = (0.9, 0.1)
    tied = (0.6, 0.6)
    inverted = (0.1, 0.9)
    failed = (None, None)
    scores_by_setting = {
        ("Logistic", "none"): [tied, tied, correct],
        ("RandomForest", "deep"): [correct, correct, inverted],
        ("RandomForest", "flat"): [tied, tied, failed],
        ("GBM", "b"): [failed] * 3,
        ("GBM", "a"): [failed] * 3,
    }
    columns = ("model_name", "setting", "fold", "customer_id", "churn", "score")
    rows = [
        dict(zip(columns, (*setting, fold, f"{churn}-{fold}", churn, score)))
        for setting, scores in scores_by_setting.items()
        for fold, pair in enumerate(scores, start=1)
        for churn, score in zip(("Yes", "No"), pair)
    ]
    return tables.write(tmp_path_factory.mktemp("logged"), cv_scores=rows)


def test_best_setting(spark, logged_dir):
    expected = [
        ("Logistic", "none", 3, 2 / 3, 12**-0.5, True),
        ("RandomForest", "deep", 3, 2 / 3, 3**-0.5, True),
        ("RandomForest", "flat", 2, 0.5, 0.0, False),
        *(("GBM", setting, 0, None, None, False) for setting in "ab"),
    ]
    assert_rows_equal(evaluation.best_setting(spark, logged_dir), expected)


def test_compare_models_includes_model_with_only_failed_fits(spark, logged_dir):
    metrics = ("auc", "sensitivity", "specificity")
    expected = [
        ("Logistic", "auc", "none", 0.5, 0.5, 0.5, 2 / 3, 0.75, 1.0, 0),
        ("Logistic", "sensitivity", "none", *[1.0] * 6, 0),
        ("Logistic", "specificity", "none", 0.0, 0.0, 0.0, 1 / 3, 0.5, 1.0, 0),
        *(
            ("RandomForest", name, "deep", 0.0, 0.5, 1.0, 2 / 3, 1.0, 1.0, 0)
            for name in metrics
        ),
        *(("GBM", name, "a", *[None] * 6, 3) for name in metrics),
    ]
    assert_rows_equal(evaluation.compare_models(spark, logged_dir), expected)


def test_select_champion(spark, logged_dir):
    expected = [
        ("Logistic", "none", 0.5, False, 1.0),
        ("RandomForest", "deep", 1.0, True, 2.0),
    ]
    assert_rows_equal(evaluation.select_champion(spark, logged_dir), expected)


def test_roi_at_standard_thresholds(spark, scored_dir):
    expected = [
        (Decimal("0.30"), 4, 2, 66, 160, 94),
        (Decimal("0.55"), 3, 2, 36, 160, 124),
        (Decimal("0.80"), 1, 1, 15, 100, 85),
    ]
    assert_rows_equal(campaigns.threshold_roi(spark, scored_dir), expected)


def test_best_threshold_and_threshold_for_recall(spark, scored_dir):
    assert_rows_equal(
        campaigns.best_threshold(spark, scored_dir), [(0.6, 3, 2, 36, 160, 124)]
    )
    assert_rows_equal(
        evaluation.threshold_for_recall(spark, scored_dir), [(0.2, 5, 3, 100.0, 60.0)]
    )


def test_dashboard_totals(spark, scored_dir):
    high_risk = (1, 1, 0.8, 80, 64.0)
    low_risk = (1, 0, 0.4, 200, 80.0)
    expected = [
        ("both", "Month-to-month", "Fiber optic", *high_risk),
        ("contract", "Month-to-month", None, *high_risk),
        ("internet_service", None, "Fiber optic", *high_risk),
        ("both", "Two year", "DSL", *low_risk),
        ("contract", "Two year", None, *low_risk),
        ("internet_service", None, "DSL", *low_risk),
        ("none", None, None, 2, 1, 0.6, 280, 144.0),
    ]
    assert_rows_equal(campaigns.dashboard_totals(spark, scored_dir), expected)


def test_relative_risk(spark, scored_dir):
    expected = [
        ("contract", "Month-to-month", 3, 200 / 3, 4 / 3),
        ("contract", "Two year", 2, 50.0, 1.0),
        ("internet_service", "Fiber optic", 3, 200 / 3, 4 / 3),
        ("internet_service", "DSL", 2, 50.0, 1.0),
    ]
    assert_rows_equal(exploration.relative_risk(spark, scored_dir), expected)


def test_survival_by_tenure(spark, scored_dir):
    expected = [
        ("Month-to-month", 1, 3, 1, 1 / 3, 2 / 3),
        ("Month-to-month", 2, 2, 1, 0.5, 1 / 3),
        ("Two year", 3, 2, 1, 0.5, 0.5),
        ("Two year", 5, 1, 0, 0.0, 0.5),
    ]
    assert_rows_equal(exploration.tenure_survival(spark, scored_dir), expected)


def test_lift_by_decile(spark, scored_dir):
    expected = [
        (1, 1, 1, 100.0, 90.0, 5 / 3, 100 / 3),
        (3, 1, 0, 0.0, 80.0, 0.0, 100 / 3),
        (5, 1, 1, 100.0, 60.0, 5 / 3, 200 / 3),
        (7, 1, 0, 0.0, 40.0, 0.0, 200 / 3),
        (9, 1, 1, 100.0, 20.0, 5 / 3, 100.0),
    ]
    assert_rows_equal(evaluation.risk_decile_lift(spark, scored_dir), expected)


def test_riskiest_segments_require_30_accounts_and_break_ties_by_size(spark, tmp_path):
    segment_counts = {
        "tiny": (29, 29),
        "small": (30, 10),
        "large": (60, 20),
        "half": (30, 15),
    }
    accounts = [
        make_account(
            f"{method}-{n}", payment_method=method, churn="Yes" if n < churned else "No"
        )
        for method, (size, churned) in segment_counts.items()
        for n in range(size)
    ]
    segments_df = exploration.riskiest_segments(
        spark, tables.write(tmp_path, subscribers=accounts)
    )
    expected = [
        (1, "half", 50.0, 750),
        (2, "large", 100 / 3, 1000),
        (3, "small", 100 / 3, 500),
    ]
    assert_rows_equal(
        segments_df.select("risk_rank", "payment_method", "churn_pct", "lost_mrr"),
        expected,
    )


def test_revenue_bridge(spark, tmp_path):
    march = dt.date(2023, 3, 1)
    june = dt.date(2023, 6, 1)
    rows = [(march, key, charge, "No") for key, charge in zip("ABCD", (10, 20, 30, 40))]
    rows += [(june, "A", 99, "Yes"), (june, "A", 15, "No"), (june, "B", None, "No")]
    rows += [(june, "C", 33, "Yes"), (june, "E", 7, "No"), (june, None, 1_000, "No")]
    snapshots = [
        make_account(
            key, row_id=row_id, snapshot_date=day, monthly_charges=charge, churn=churn
        )
        for row_id, (day, key, charge, churn) in enumerate(rows)
    ]
    bridge_df = history.revenue_bridge(
        spark, tables.write(tmp_path, subscriber_history=snapshots)
    )
    assert_rows_equal(bridge_df, [(june, march, 1, 1, 1, 100, 7, 5, 20, 30, 40, 22)])


def test_predictor_drift(spark, tmp_path):
    data_dir = tables.write(
        tmp_path,
        subscribers=[
            make_account(key, tenure=tenure)
            for key, tenure in zip("ABCD", (1, 3, 5, 7))
        ],
        subscriber_updates=[
            update(1, "A", 1, tenure=9, gender="x"),
            update(2, "B", 1, tenure=4),
        ],
    )
    drift = {
        row.predictor: row[1:]
        for row in history.predictor_drift(spark, data_dir).collect()
    }
    assert drift["tenure"] == (4, 4, 0, 0, 0.5, 1)
    assert drift["gender"] == (4, 4, 0, 0, 0.25, 1)
    assert drift["contract"] == (4, 4, 0, 0, 0.0, 0)
    assert drift["cpi_at_signup"] == (0, 0, 4, 4, None, None)
