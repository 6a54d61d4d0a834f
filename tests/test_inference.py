"""Test significance tests and regressions against known answers and brute-force references."""

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayrate.operators import regression
from stayrate.plans import exploration, exploration_sql, inference
from stayrate.plans.features import load_features
from stayrate.plans.features_sql import FEATURE_VIEW
from stayrate.plans.history_sql import PRICED_HISTORY
from stayrate.schema import CATEGORICAL_ATTRIBUTES, NUMERIC_PREDICTORS
from tests import brute_force, tables
from tests.comparing import assert_matches_sql, assert_rows_equal, run_sql
from tests.tables import make_df


def get_values_by_churn_class(data_dir: str, column: str) -> tuple[list, list]:
    _, rows = run_sql(f"SELECT churn, {column} FROM ({FEATURE_VIEW})", data_dir)
    return tuple(
        [v for churn, v in rows if churn == c and v is not None] for c in ("No", "Yes")
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_numeric_driver_tests_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = inference.numeric_driver_tests(spark, data_dir).collect()
    assert [row.feature for row in rows] == list(NUMERIC_PREDICTORS)
    for row in rows:
        retained, churned = (
            np.array(values, dtype=float)
            for values in get_values_by_churn_class(data_dir, row.feature)
        )
        expected = (
            retained.size,
            churned.size,
            retained.mean(),
            churned.mean(),
            *brute_force.welch_t_test(retained, churned),
        )
        assert row[1:8] == pytest.approx(expected, rel=1e-6, abs=0)
        assert row.significant == (row.p_value < 0.05)


def test_welch_confidence_bounds_match_significance_level(spark, medium_dir):
    row = inference.welch_t_test(spark, medium_dir).first()
    retained, churned = (
        np.array(values, dtype=float)
        for values in get_values_by_churn_class(medium_dir, "monthly_charges")
    )
    for bound in (row.ci_low, row.ci_high):
        assert brute_force.welch_t_test(retained - bound, churned)[2] == pytest.approx(
            0.05
        )
    assert row.p_label == "<0.001"


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_chi_square_drivers_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = inference.chi_square_drivers(spark, data_dir).collect()
    assert sorted(row.driver for row in rows) == sorted(CATEGORICAL_ATTRIBUTES)
    for row in rows:
        retained, churned = get_values_by_churn_class(data_dir, row.driver)
        observed = np.array(
            [
                [retained.count(level), churned.count(level)]
                for level in {*retained, *churned}
            ]
        )
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        statistic = ((observed - expected) ** 2 / expected).sum()
        dof = len(observed) - 1
        p_value = brute_force.chi_square_upper(statistic, dof)
        assert row[1:5] == pytest.approx(
            (observed.sum(), dof, statistic, p_value), 1e-6, abs=0
        )
        assert (row.chi_square_yates is None) == (dof != 1)


def coefficients(spark, rows: list[tuple]) -> list:
    df = make_df(spark, "churn string, x double, z double", rows)
    fit_df = regression.compute_odds_ratios(df, {"x": F.col("x"), "z": F.col("z")})
    return [row.coefficient for row in fit_df.collect()]


def assert_maximizes_likelihood(estimates: list[float], rows: list[tuple]) -> None:
    design = np.array([(1, *row[1:]) for row in rows], dtype=float)
    probs = np.exp(-np.logaddexp(0, -design @ estimates))
    gradient = (np.array([row[0] == "Yes" for row in rows]) - probs) @ design
    newton_step = np.linalg.solve(design.T * probs * (1 - probs) @ design, gradient)
    assert np.abs(newton_step).max() < 1e-9


@pytest.fixture
def overlapping() -> list[tuple]:
    rng = random.Random(3)
    points = [(rng.uniform(0, 100), float(rng.random() < 0.4)) for _ in range(200)]
    return [
        ("Yes" if rng.random() < 0.1 + x / 200 + z / 5 else "No", x, z)
        for x, z in points
    ]


@pytest.mark.parametrize("label", ["Yes", "No"])
def test_fit_converges_with_extreme_outlier(spark, overlapping, label):
    rows = [*overlapping, (label, 9_999_999_999.99, 0.0)]
    assert_maximizes_likelihood(coefficients(spark, rows), rows)


@pytest.mark.parametrize(
    "spoil",
    [
        pytest.param(lambda churn, x, z: (churn, x, 1.0), id="constant term"),
        pytest.param(lambda churn, x, z: (churn, x, 3 - x / 7), id="collinear terms"),
        pytest.param(lambda churn, x, z: ("No", x, z), id="one class"),
        pytest.param(
            lambda churn, x, z: ("Yes" if x > 50 else "No", x, z), id="separated"
        ),
        pytest.param(
            lambda churn, x, z: ("Yes" if z else churn, x, z), id="pure level"
        ),
        pytest.param(
            lambda churn, x, z: (churn if z else "No", x, z), id="pure baseline"
        ),
    ],
)
def test_coefficients_are_null_without_unique_finite_mle(spark, overlapping, spoil):
    assert coefficients(spark, [spoil(*row) for row in overlapping]) == [None] * 3


def test_odds_ratios_maximize_likelihood_and_handle_empty_input(
    spark, medium_dir, empty_dir
):
    _, rows = run_sql(
        """
        FROM (SELECT churn, tenure, monthly_charges, contract = 'Month-to-month',
                     internet_service = 'Fiber optic', payment_method = 'Electronic check'
              FROM subscribers WHERE churn IN ('Yes', 'No'))
        WHERE COLUMNS(*) IS NOT NULL
        """,
        medium_dir,
    )
    fit_rows = inference.logistic_odds_ratios(spark, medium_dir).collect()
    assert {row.accounts for row in fit_rows} == {len(rows)}
    assert_maximizes_likelihood([np.log(row.odds_ratio) for row in fit_rows], rows)
    empty_fit_df = inference.logistic_odds_ratios(spark, empty_dir)
    assert_rows_equal(empty_fit_df, [(row.term, 0, None, None) for row in fit_rows])


def test_multiple_snapshots_identify_cpi_inflation_and_tenure_effects(
    spark, medium_dir
):
    _, rows = run_sql(
        f"""
        FROM (SELECT churn, cpi_at_signup, inflation_point_increase, tenure, tenure <= 6,
                     tenure > 24, contract = 'Month-to-month'
              FROM ({PRICED_HISTORY}) WHERE churn IN ('Yes', 'No') AND tenure >= 0)
        WHERE COLUMNS(*) IS NOT NULL
        """,
        medium_dir,
    )
    fit_rows = inference.signup_inflation_effect(spark, medium_dir).collect()
    estimates = [row.coefficient for row in fit_rows]
    assert {row.n_rows for row in fit_rows} == {len(rows)}
    assert_maximizes_likelihood(estimates, rows)

    design = np.array([(1, *row[1:]) for row in rows], float)
    probs = 1 / (1 + np.exp(-design @ estimates))
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(design.T * (probs * (1 - probs)) @ design))
    )
    assert [row.std_error for row in fit_rows] == pytest.approx(std_errors)
    assert [row.significant for row in fit_rows] == list(
        np.abs(estimates) > 1.959964 * std_errors
    )


def test_single_history_snapshot_identifies_no_effects(spark, tmp_path):
    rng = random.Random(1)
    snapshot_date = dt.date(2024, 1, 1)
    levels = {"contract": ["Month-to-month", "One year"], "churn": ["Yes", "No"]}
    rows = [
        tables.make_account(
            f"A-{n}", row_id=n, snapshot_date=snapshot_date, tenure=n % 40
        )
        | {name: rng.choice(choices) for name, choices in levels.items()}
        for n in range(200)
    ]
    index_rows = [
        row | {"cpi_value": Decimal(rng.randrange(300))}
        for row in tables.make_price_index_rows(40)
    ]
    data_dir = tables.write(tmp_path, subscriber_history=rows, price_index=index_rows)
    fit_df = inference.signup_inflation_effect(spark, data_dir).drop("term")
    assert_rows_equal(fit_df, [(200, None, None, None, None)] * 7)


def test_database_report_matches_source_table_results(spark, awkward_dir):
    *findings, significant = exploration.churn_driver_report(spark, awkward_dir).first()
    t_test = inference.welch_t_test(spark, awkward_dir).first()
    _, [counts] = run_sql(
        f"SELECT count(), count(cpi_at_signup) FROM ({FEATURE_VIEW})", awkward_dir
    )
    expected = (*counts, *findings, t_test.t_stat, t_test.dof, significant)
    assert_rows_equal(exploration.database_churn_report(spark, awkward_dir), [expected])


def test_recovers_synthetic_cpi_effect_and_flags_unidentified_effects(spark, tmp_path):
    index_rows = tables.make_price_index_rows(24)
    for index_row in index_rows[::2]:
        index_row["cpi_value"] += Decimal(10)
    accounts = [
        tables.make_account(
            f"{tenure}-{n}", tenure=tenure, churn="Yes" if n < churn_count else "No"
        )
        for tenure, churn_count in enumerate([5, 2] * 12)
        for n in range(10)
    ]
    data_dir = tables.write(tmp_path, subscribers=accounts, price_index=index_rows)
    effects = inference.single_snapshot_signup_effects(spark, data_dir).collect()
    effects_by_key = {(row.term, row.held_fixed): row for row in effects}

    # A 10-point CPI increase raises the churn odds from 2:8 to 5:5, an odds ratio of 4.
    assert effects_by_key["cpi_at_signup", "tenure"].odds_ratio ** 10 == pytest.approx(
        4
    )
    assert effects_by_key[
        "inflation_point_increase", "tenure"
    ].odds_ratio ** 10 == pytest.approx(1 / 4)
    assert effects_by_key["cpi_at_signup", "tenure"].p_value < 0.001
    assert {key for key, row in effects_by_key.items() if not row.identified} == {
        ("cpi_at_signup", "tenure, inflation_point_increase"),
        ("cpi_at_signup", "each_tenure_month"),
        ("inflation_point_increase", "tenure, cpi_at_signup"),
    }
    assert all((row.coefficient is not None) == row.identified for row in effects)


def test_no_effect_is_identified_without_accounts(spark, empty_dir):
    effects = inference.single_snapshot_signup_effects(spark, empty_dir).collect()
    assert {(row.accounts, row.identified) for row in effects} == {(0, False)}


def test_report_rerun_overwrites_output_tables(spark, small_dir, awkward_dir, tmp_path):
    for data_dir in (small_dir, awkward_dir):
        exploration.write_report(load_features(spark, data_dir), str(tmp_path))
    segment_sql_prefix = f"FROM ({exploration_sql.SEGMENT_MIX}) WHERE segment_column = "
    for name, sql in {
        "churn_by_contract": f"{segment_sql_prefix} 'contract'",
        "churn_by_internet_service": f"{segment_sql_prefix} 'internet_service'",
        "bill_box_stats": exploration_sql.CHARGES_BOX_STATS,
        "tenure_histogram": exploration_sql.TENURE_HISTOGRAM,
        "tenure_bill_grid": exploration_sql.REVENUE_RISK_GRID,
    }.items():
        assert_matches_sql(spark.read.parquet(str(tmp_path / name)), sql, awkward_dir)


def test_churn_driver_report_matches_known_values(spark, tmp_path):
    charges_by_label = {"No": [20, 30, 40, 50], "Yes": [60, 80, 100], "Pending": [1]}
    accounts = [
        tables.make_account(
            f"A-{charge}",
            churn=churn,
            monthly_charges=Decimal(charge),
            internet_service="Fiber optic" if charge >= 50 else "DSL",
        )
        for churn, charges in charges_by_label.items()
        for charge in charges
    ]
    report_df = exploration.churn_driver_report(
        spark, tables.write(tmp_path, subscribers=accounts)
    )
    assert_rows_equal(report_df, [(7, 300 / 7, None, 75.0, 0.0, 35.0, 80.0, True)])
