"""Brute-force reference implementations used to verify the Spark statistics."""

import math
from collections.abc import Iterable

import numpy as np


def auc(pairs: Iterable[tuple[str, float]]) -> float | None:
    """Return the fraction of Yes-No pairs in which Yes scores higher, counting ties as half."""
    pairs = list(pairs)
    positives, negatives = (
        np.array([s for label, s in pairs if label == target])
        for target in ("Yes", "No")
    )
    if not (positives.size and negatives.size):
        return None
    return float((np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2)


def _integrate_upper_tail(log_density, lower_bound: float) -> float:
    """Integrate a density from ``lower_bound`` to infinity on a log-spaced grid."""
    log_distance = np.linspace(-40, 40, 16_001)
    integrand = np.exp(log_density(lower_bound + np.exp(log_distance)) + log_distance)
    return float(np.trapezoid(integrand, log_distance))


def student_two_sided(t_stat: float, dof: float) -> float:
    """Return the two-sided p-value under Student's t-distribution."""
    log_norm = (
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    )
    return 2 * _integrate_upper_tail(
        lambda t: log_norm - (dof + 1) / 2 * np.log1p(t * t / dof), abs(t_stat)
    )


def chi_square_upper(statistic: float, dof: float) -> float:
    """Return the upper-tail probability of the chi-square distribution."""
    log_norm = -dof / 2 * math.log(2) - math.lgamma(dof / 2)
    return _integrate_upper_tail(
        lambda x: log_norm + (dof / 2 - 1) * np.log(x) - x / 2, statistic
    )


def welch_t_test(
    retained: np.ndarray, churned: np.ndarray
) -> tuple[float, float, float]:
    """Return Welch's t-statistic, degrees of freedom and p-value."""
    a = retained.var(ddof=1) / retained.size
    b = churned.var(ddof=1) / churned.size
    t_stat = (retained.mean() - churned.mean()) / math.sqrt(a + b)
    dof = (a + b) ** 2 / (a * a / (retained.size - 1) + b * b / (churned.size - 1))
    return t_stat, dof, student_two_sided(t_stat, dof)


def silverman_bandwidth(scores: np.ndarray) -> float:
    """Return the KDE bandwidth given by Silverman's rule of thumb."""
    sd = scores.std(ddof=1)
    iqr = np.subtract(*np.percentile(scores, [75, 25]))
    return 0.9 * (min(sd, iqr / 1.34) if iqr else sd) * scores.size**-0.2


def gaussian_kde(scores: np.ndarray, grid: np.ndarray) -> np.ndarray:
    """Evaluate the Gaussian kernel density estimate of the scores at each grid point."""
    bandwidth = silverman_bandwidth(scores)
    kernels = np.exp(-0.5 * (np.subtract.outer(grid, scores) / bandwidth) ** 2)
    return kernels.mean(axis=1) / (bandwidth * math.sqrt(math.tau))


def min_log_loss(design_matrix: np.ndarray, labels: np.ndarray) -> float:
    """Approximate the minimum mean log loss of a logistic regression using IRLS."""
    log_odds = np.zeros(labels.size)
    for _ in range(25):
        probs = np.clip(1 / (1 + np.exp(-log_odds)), 1e-12, 1 - 1e-12)
        sqrt_weights = np.sqrt(probs * (1 - probs))
        step = np.linalg.lstsq(
            design_matrix * sqrt_weights[:, None],
            (labels - probs) / sqrt_weights,
            rcond=1e-11,
        )[0]
        log_odds += design_matrix @ step
    return float(np.logaddexp(0, np.where(labels, -log_odds, log_odds)).mean())


def rank_error(values: list, estimate, quantile: float) -> float:
    """Return the distance between the quantile's target rank and the estimate's nearest rank."""
    ranks = [
        rank for rank, value in enumerate(sorted(values), start=1) if value == estimate
    ]
    return min(abs(rank - quantile * len(values)) for rank in ranks)
