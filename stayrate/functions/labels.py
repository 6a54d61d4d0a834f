"""Churn label predicates and thresholding of risk scores into predicted labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayrate.functions.columns import ColumnOrName, as_column

CHURNED = "Yes"
RETAINED = "No"
CLASSES = (RETAINED, CHURNED)
DECISION_THRESHOLD = 0.5


def is_churned() -> Column:
    """Return whether the account has churned."""
    return F.col("churn") == CHURNED


def is_active() -> Column:
    """Return whether the account is still active."""
    return F.col("churn") == RETAINED


def is_labelled() -> Column:
    """Return whether the label exactly matches one of the two classes."""
    return F.col("churn").isin(*CLASSES)


def is_probability(score: ColumnOrName = "score") -> Column:
    """Return whether the score is in [0, 1]. False for NaN, which Spark sorts above all numbers."""
    return as_column(score).between(0.0, 1.0)


def is_flagged(
    score: ColumnOrName = "score", cut: float = DECISION_THRESHOLD
) -> Column:
    """Return whether the score is strictly above the threshold ``cut``."""
    return as_column(score) > cut


def predicted_label(
    score: ColumnOrName = "score", cut: float = DECISION_THRESHOLD
) -> Column:
    """Return "Yes" above the threshold ``cut``, "No" at or below it, and null for a null score."""
    flagged = is_flagged(score, cut)
    return F.when(flagged, CHURNED).when(~flagged, RETAINED)
