"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def with_pushdown_barrier(expr: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into every filter that uses it.

    Filters are not pushed down through a generator, and this one emits exactly one row per input
    row.
    """
    return F.explode_outer(F.array(expr))
