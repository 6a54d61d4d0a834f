"""Counts, exact monetary sums and ratios shared across reports."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayrate.functions.columns import ColumnOrName, as_column
from stayrate.functions.labels import is_churned
from stayrate.schema import MONEY_TOTAL


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator`` as a double, or null if the denominator is 0."""
    return safe_divide(as_column(numerator).cast("double") * 100, denominator)


def ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Return ``ceil(count * fraction)`` using only integer arithmetic."""
    scaled = count * fraction.numerator + (fraction.denominator - 1)
    return F.call_function("div", scaled, F.lit(fraction.denominator))


def decimal_ratio(numerator: ColumnOrName, count: ColumnOrName) -> Column:
    """Return ``numerator / count`` with enough decimal places to avoid false ties when rounded."""
    return F.try_divide(
        as_column(numerator).cast(MONEY_TOTAL), as_column(count).cast("decimal(14,0)")
    )


def mrr(condition: Column | None = None) -> Column:
    """Aggregate monthly recurring revenue: the exact sum of monthly charges, or 0 if none."""
    charges = F.col("monthly_charges")
    total = F.sum(charges if condition is None else F.when(condition, charges))
    return F.coalesce(total, F.lit(0)).cast(MONEY_TOTAL)


def exact_mean(amount: ColumnOrName) -> Column:
    """Aggregate the mean from an exact sum, so it is independent of row order and partitioning."""
    return safe_divide(F.sum(amount), F.count(amount))


def churn_pct(condition: Column) -> Column:
    """Aggregate the percentage of churned accounts among rows matching ``condition``."""
    return percent(F.count_if(condition & is_churned()), F.count_if(condition))


def churn_counts() -> list[Column]:
    """Return the ``accounts``, ``churned`` and ``churn_pct`` aggregate expressions."""
    accounts = F.count("*")
    churned = F.count_if(is_churned())
    return [
        accounts.alias("accounts"),
        churned.alias("churned"),
        percent(churned, accounts).alias("churn_pct"),
    ]
