"""Logistic regression for statistical inference: a few named terms, fitted to full convergence.

An odds ratio is only meaningful at a unique, finite maximum of the likelihood. MLlib's solvers
return coefficients whether or not one exists, so these fits run Newton's method on Spark
aggregates and report when there is none. Predictive models are in ``stayrate.models``.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrate.functions.labels import is_active, is_churned, is_labelled
from stayrate.functions.probability import chi_square_upper
from stayrate.schema import DOUBLE, BOOLEAN, LONG, TEXT, build_schema
from stayrate.sources.storage import materialize
from stayrate.sources.tables import create_dataframe

_MAX_ITERATIONS = 60
_STEP_TOLERANCE = 1e-8
_SINGULARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LikelihoodDerivatives:
    """The log-likelihood, its gradient and the information matrix at given coefficients."""

    log_likelihood: float
    gradient: np.ndarray
    information: np.ndarray

    def covariance(self) -> np.ndarray | None:
        """Return the inverse of the information matrix, or None if it is numerically singular."""
        scale = np.sqrt(np.diag(self.information))
        if not np.all(scale > 0):
            return None
        normalized = self.information / np.outer(scale, scale)
        if np.linalg.eigvalsh(normalized)[0] < _SINGULARITY_TOLERANCE:
            return None
        return np.linalg.inv(normalized) / np.outer(scale, scale)


@dataclass(frozen=True)
class Estimate:
    """Maximum-likelihood coefficients and their standard errors."""

    coefficients: np.ndarray
    std_errors: np.ndarray


def maximize_likelihood(
    evaluate: Callable[[np.ndarray], LikelihoodDerivatives], num_terms: int
) -> Estimate | None:
    """Maximize the likelihood using Newton's method with step halving, starting from zero.

    Returns None for collinear terms, and for separated classes, where the steps never converge.
    """
    coefficients = np.zeros(num_terms)
    step = np.zeros(num_terms)
    best_log_likelihood = -np.inf
    term_scale = None
    for _ in range(_MAX_ITERATIONS):
        derivatives = evaluate(coefficients + step)
        if derivatives.log_likelihood < best_log_likelihood - 1e-10 * abs(
            best_log_likelihood
        ):
            step = step / 2
            continue
        coefficients = coefficients + step
        best_log_likelihood = derivatives.log_likelihood
        covariance = derivatives.covariance()
        if covariance is None:
            return None
        if term_scale is None:
            term_scale = np.sqrt(
                np.diag(derivatives.information) / derivatives.information[0, 0]
            )
        step = covariance @ derivatives.gradient
        if np.all(
            np.abs(step) <= _STEP_TOLERANCE * (1 / term_scale + np.abs(coefficients))
        ):
            return Estimate(coefficients + step, np.sqrt(np.diag(covariance)))
    return None


def _aggregate_covariate_patterns(
    accounts: DataFrame, terms: Mapping[str, Column]
) -> DataFrame:
    """Count churned and retained accounts for each distinct combination of non-null term values."""
    term_cols = (term.cast("double").alias(name) for name, term in terms.items())
    return (
        accounts.filter(is_labelled())
        .select(*term_cols, "churn")
        .dropna()
        .groupBy(*terms)
        .agg(F.count_if(is_churned()).alias("yes"), F.count_if(is_active()).alias("no"))
    )


def _make_likelihood_evaluator(
    patterns: DataFrame, names: list[str]
) -> Callable[[np.ndarray], LikelihoodDerivatives]:
    """Return a likelihood evaluator that runs one single-row aggregation over ``patterns`` per call."""
    churned = F.col("yes")
    retained = F.col("no")
    log_odds = F.col("log_odds")
    p_churn = 1 / (1 + F.exp(-log_odds))
    p_retain = 1 / (1 + F.exp(log_odds))
    misclassified = F.when(log_odds > 0, retained).otherwise(churned)
    log_likelihood = -misclassified * F.abs(log_odds) - (churned + retained) * F.log1p(
        F.exp(-F.abs(log_odds))
    )
    working_cols = {
        "residual": churned * p_retain - retained * p_churn,
        "weight": (churned + retained) * p_churn * p_retain,
    }
    upper_indices = np.triu_indices(len(names))
    sums = [
        F.sum(log_likelihood),
        F.array(*(F.sum(F.col("residual") * F.col(name)) for name in names)),
        F.array(
            *(
                F.sum(F.col("weight") * F.col(names[i]) * F.col(names[j]))
                for i, j in zip(*upper_indices)
            )
        ),
    ]

    def evaluate(coefficients: np.ndarray) -> LikelihoodDerivatives:
        linear_predictor = sum(
            F.col(name) * value for name, value in zip(names, coefficients.tolist())
        )
        totals = (
            patterns.withColumn("log_odds", linear_predictor)
            .withColumns(working_cols)
            .agg(*sums)
            .first()
        )
        information = np.zeros((len(names), len(names)))
        information[upper_indices] = information.T[upper_indices] = totals[2]
        return LikelihoodDerivatives(totals[0], np.array(totals[1]), information)

    return evaluate


def compute_odds_ratios(accounts: DataFrame, terms: Mapping[str, Column]) -> DataFrame:
    """Return unstandardized coefficients, odds ratios and Wald tests for the intercept and terms.

    All are null in every row if the likelihood has no unique finite maximum.
    """
    names = ["intercept", *terms]
    patterns = materialize(_aggregate_covariate_patterns(accounts, terms)).withColumn(
        "intercept", F.lit(1.0)
    )
    class_sizes = [
        size or 0 for size in patterns.agg(F.sum("yes"), F.sum("no")).first()
    ]
    estimate = (
        maximize_likelihood(_make_likelihood_evaluator(patterns, names), len(names))
        if all(class_sizes)
        else None
    )
    term_estimates = [(None, None)] * len(names)
    if estimate:
        term_estimates = zip(
            estimate.coefficients.tolist(), estimate.std_errors.tolist()
        )
    estimates = create_dataframe(
        accounts.sparkSession,
        build_schema(term=TEXT, accounts=LONG, coefficient=DOUBLE, std_error=DOUBLE),
        [
            (name, sum(class_sizes), *values)
            for name, values in zip(names, term_estimates)
        ],
    )
    return _with_wald_test(estimates)


def _with_wald_test(estimates: DataFrame) -> DataFrame:
    wald_statistic = F.pow(F.col("coefficient") / F.col("std_error"), 2)
    return estimates.withColumns(
        {
            "odds_ratio": F.exp("coefficient"),
            "p_value": chi_square_upper(wald_statistic, F.lit(1)),
        }
    )


SIGNUP_TERMS = ("tenure", "cpi_at_signup", "inflation_point_increase")

# (term, controls) pairs: each effect is estimated unadjusted, then controlling for confounders.
_SIGNUP_MODEL_SPECS = (
    ("cpi_at_signup", ()),
    ("cpi_at_signup", ("tenure",)),
    ("cpi_at_signup", ("tenure", "log_tenure")),
    ("cpi_at_signup", ("tenure", "inflation_point_increase")),
    ("cpi_at_signup", ("each_tenure_month",)),
    ("inflation_point_increase", ()),
    ("inflation_point_increase", ("tenure",)),
    ("inflation_point_increase", ("tenure", "cpi_at_signup")),
    ("tenure", ()),
    ("tenure", ("cpi_at_signup",)),
)
_EFFECT_SCHEMA = build_schema(
    term=TEXT,
    held_fixed=TEXT,
    accounts=LONG,
    signup_months=LONG,
    identified=BOOLEAN,
    own_variance_share=DOUBLE,
    coefficient=DOUBLE,
    std_error=DOUBLE,
)


def _fit_cohorts(
    design: np.ndarray, churned: np.ndarray, retained: np.ndarray
) -> Estimate | None:
    def evaluate(coefficients: np.ndarray) -> LikelihoodDerivatives:
        log_odds = design @ coefficients
        log_p_churn = -np.logaddexp(0, -log_odds)
        log_p_retain = -np.logaddexp(0, log_odds)
        residual = churned * np.exp(log_p_retain) - retained * np.exp(log_p_churn)
        weight = (churned + retained) * np.exp(log_p_churn + log_p_retain)
        return LikelihoodDerivatives(
            churned @ log_p_churn + retained @ log_p_retain,
            residual @ design,
            design.T * weight @ design,
        )

    return maximize_likelihood(evaluate, design.shape[1])


def _unexplained_variance_ratio(design: np.ndarray, weights: np.ndarray) -> float:
    """Return the share of the last column's variance not explained by the preceding columns."""
    if len(design) < 2 or np.ptp(design[:, -1]) == 0:
        return 0.0
    sqrt_weights = np.sqrt(weights)
    target = (design[:, -1] - np.average(design[:, -1], weights=weights)) * sqrt_weights
    controls = design[:, :-1] * sqrt_weights[:, None]
    residual = target - controls @ np.linalg.lstsq(controls, target)[0]
    ratio = float(residual @ residual / (target @ target))
    return ratio if ratio > _SINGULARITY_TOLERANCE else 0.0


def _fit_signup_models(cohorts: dict[str, np.ndarray]) -> Iterator[tuple]:
    churned, retained = cohorts["yes"], cohorts["no"]
    for term, controls in _SIGNUP_MODEL_SPECS:
        variance_ratio, estimate = 0.0, None
        # A fixed effect per month saturates the model, so the CPI effect is not identified.
        if "each_tenure_month" not in controls:
            design = np.column_stack(
                [np.ones(len(churned)), *map(cohorts.get, (*controls, term))]
            )
            variance_ratio = _unexplained_variance_ratio(design, churned + retained)
            estimate = (
                _fit_cohorts(design, churned, retained) if variance_ratio else None
            )
        yield (
            term,
            ", ".join(controls) or "nothing",
            int((churned + retained).sum()),
            len(churned),
            estimate is not None,
            variance_ratio,
            float(estimate.coefficients[-1]) if estimate else None,
            float(estimate.std_errors[-1]) if estimate else None,
        )


def estimate_signup_effects(accounts: DataFrame) -> DataFrame:
    """Estimate the effects of tenure, signup CPI and inflation, where a snapshot identifies them.

    Each row is the change in churn log-odds per unit of ``term``, controlling for ``held_fixed``.
    ``own_variance_share`` is the share of the term's variance that the controls do not explain.
    If it is zero, the effect is not ``identified`` and the estimate is null.

    Two such cases follow from having one snapshot: inflation since signup is a constant minus
    the CPI at signup, and both are functions of tenure. The estimates that do adjust for tenure
    depend on the functional form assumed for its effect, and are not causal.
    """
    # Safe to collect: one row per price index month, so at most 119,988 for any number of accounts.
    patterns = _aggregate_covariate_patterns(
        accounts, {name: F.col(name) for name in SIGNUP_TERMS}
    ).toArrow()
    cohorts = {
        name: patterns[name].to_numpy().astype(float) for name in patterns.column_names
    }
    cohorts["log_tenure"] = np.log1p(np.maximum(cohorts["tenure"], 0))
    effects = create_dataframe(
        accounts.sparkSession, _EFFECT_SCHEMA, _fit_signup_models(cohorts)
    )
    return _with_wald_test(effects)
