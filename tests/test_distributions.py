"""Tests for density estimates, classification metrics and sketch-based approximations."""

import numpy as np
import pytest
from stayrate.operators.campaigns import sketched_cutoff
from stayrate.operators.evaluation import (
    exact_auc,
    metrics_at_threshold,
    roc_points,
    approx_auc,
)
from stayrate.plans import campaigns, evaluation, exploration
from stayrate.plans.evaluation_sql import SCORED_ACCOUNTS
from stayrate.plans.features_sql import FEATURE_VIEW
from tests import brute_force
from tests.comparing import assert_rows_equal, run_sql
from tests.tables import make_df

pytestmark = pytest.mark.usefixtures("like_a_cluster")

_RNG = np.random.default_rng(5)
SCORE_DISTRIBUTIONS = {
    "smooth": (_RNG.beta(4, 3, 900), _RNG.beta(2, 5, 2500)),
    "few ties": (_RNG.choice([0.2, 0.5, 0.8], 500), _RNG.choice([0.2, 0.5], 700)),
    "one hot value": (
        np.r_[[0.5] * 800, _RNG.random(40)],
        np.r_[[0.5] * 900, _RNG.random(90)],
    ),
    "packed": (0.5 + 1e-9 * _RNG.random(600), 0.5 + 1e-9 * _RNG.beta(1, 2, 600)),
    "spike between grid points": (0.3 + 1e-3 * _RNG.random(300), _RNG.random(300)),
    "tiny": (np.array([0.4, 0.6, 0.8, 0.9]), np.array([0.1, 0.2, 0.3, 0.4, 0.5, 0.7])),
}


def make_labelled_scores(distribution: str) -> list[tuple[str, float]]:
    positives, negatives = SCORE_DISTRIBUTIONS[distribution]
    return [("Yes", score) for score in positives.tolist()] + [
        ("No", score) for score in negatives.tolist()
    ]


def make_scores_df(spark, rows):
    return make_df(spark, "churn string, score double", rows)


def assert_density_is_close(
    actual: list, labelled_scores: list[tuple[str, float]]
) -> None:
    grid = np.linspace(
        min(s for _, s in labelled_scores), max(s for _, s in labelled_scores), 512
    )
    for label in ("Yes", "No"):
        scores = np.array([score for churn, score in labelled_scores if churn == label])
        curve = np.array(sorted(row[1:] for row in actual if row.churn == label))
        expected = brute_force.gaussian_kde(scores, grid)
        assert curve[:, 0].tolist() == list(range(512))
        assert curve[:, 1] == pytest.approx(grid, abs=1e-15)
        assert curve[:, 2] == pytest.approx(
            brute_force.silverman_bandwidth(scores), rel=1e-5, abs=0
        )
        assert curve[:, 3] == pytest.approx(expected, rel=0, abs=expected.max() / 1000)


def test_score_density_matches_exact_kde_on_edge_cases(spark, awkward_dir):
    _, labelled_scores = run_sql(
        f"SELECT churn, score FROM {SCORED_ACCOUNTS}", awkward_dir
    )
    assert_density_is_close(
        evaluation.score_density(spark, awkward_dir).collect(), labelled_scores
    )


def test_exact_and_approx_auc_across_score_distributions(spark):
    rows = [
        (name, *pair)
        for name in SCORE_DISTRIBUTIONS
        for pair in make_labelled_scores(name)
    ]
    rows += [
        ("one class", "No", 0.1),
        ("failed", "Yes", None),
        ("tiny", "Yes", float("nan")),
    ]
    scores_df = make_df(spark, "name string, churn string, score double", rows)
    expected = {
        name: (
            len(positives),
            len(negatives),
            brute_force.auc(make_labelled_scores(name)),
        )
        for name, (positives, negatives) in SCORE_DISTRIBUTIONS.items()
    }
    expected |= {"one class": (0, 1, None), "failed": (0, 0, None)}

    assert_rows_equal(
        exact_auc(scores_df, ["name"]), [(name, *row) for name, row in expected.items()]
    )
    estimates = {row.name: row[1:] for row in approx_auc(scores_df, ["name"]).collect()}
    assert estimates == {
        name: pytest.approx(row, abs=0.001) for name, row in expected.items()
    }


def test_sketches_stay_within_error_bounds_after_compression(spark):
    scores_df = spark.range(0, 300_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 'Yes', 'No') AS churn",
        "pow(id / 300000D, if(id % 3 = 0, 4, 9)) AS score",
        "CAST(1 AS decimal(12,2)) AS monthly_charges",
    )
    expected_auc = exact_auc(scores_df).first().auc
    assert approx_auc(scores_df, []).first().auc == pytest.approx(
        expected_auc, abs=0.001
    )
    assert sketched_cutoff(scores_df).first().flagged == pytest.approx(75_000, abs=100)


def test_pooled_auc_of_cv_predictions_matches_brute_force(spark, awkward_dir):
    _, predictions = run_sql("SELECT DISTINCT * FROM cv_scores", awkward_dir)
    actual = evaluation.approx_roc_auc(spark, awkward_dir).collect()
    assert {row[:2] for row in actual} == {
        prediction[1:3] for prediction in predictions
    }
    for row in actual:
        labelled_scores = [
            p[4:]
            for p in predictions
            if p[1:3] == row[:2] and p[5] is not None and 0 <= p[5] <= 1
        ]
        class_counts = [
            sum(churn == label for churn, _ in labelled_scores)
            for label in ("Yes", "No")
        ]
        assert row[2:] == pytest.approx(
            (*class_counts, brute_force.auc(labelled_scores)), abs=0.001
        )


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_approx_quartiles_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"SELECT churn, monthly_charges, total_charges FROM ({FEATURE_VIEW})"
    _, rows = run_sql(sql, data_dir)
    actual = exploration.approx_charge_quartiles(spark, data_dir).collect()
    assert len({row[:3] for row in actual}) == 12
    for row in actual:
        col_index = 1 if row.measure_name == "monthly_charges" else 2
        values = [
            r[col_index] for r in rows if r[0] == row.churn and r[col_index] is not None
        ]
        assert row.n_values == len(values)
        error = brute_force.rank_error(values, row.estimate, row.quartile / 4)
        assert error <= len(values) / 1000 + 1


def test_approx_cutoff_reports_exact_totals_at_estimated_threshold(spark, awkward_dir):
    sql = f"SELECT score, monthly_charges FROM {SCORED_ACCOUNTS} WHERE churn = 'No'"
    _, rows = run_sql(sql, awkward_dir)
    actual = campaigns.approx_risk_cutoff(spark, awkward_dir).first()
    flagged_charges = [
        charge or 0 for score, charge in rows if score >= actual.min_score
    ]
    assert actual == (
        len(rows),
        actual.min_score,
        len(flagged_charges),
        sum(flagged_charges),
    )
    error = brute_force.rank_error(
        [-score for score, _ in rows], -actual.min_score, 1 / 4
    )
    assert error <= len(rows) / 1000 + 1


@pytest.mark.parametrize(
    "query",
    [
        evaluation.score_density,
        evaluation.approx_roc_auc,
        exploration.approx_charge_quartiles,
        exploration.scatter_sample,
        campaigns.approx_risk_cutoff,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_metrics_and_roc_curve_match_known_values(spark):
    scores_df = make_scores_df(spark, make_labelled_scores("tiny"))
    metrics = metrics_at_threshold(scores_df).first()
    assert (metrics.tp, metrics.fp, metrics.fn, metrics.tn) == (3, 1, 1, 5)
    assert (metrics.accuracy_pct, metrics.recall_pct, metrics.kappa) == pytest.approx(
        (80, 75, 7 / 12)
    )
    points = sorted(roc_points(scores_df).collect())
    auc = np.trapezoid(
        [p.sensitivity for p in points], [1 - p.specificity for p in points]
    )
    assert (len(points), auc) == (10, pytest.approx(41 / 48))
