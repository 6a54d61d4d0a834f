"""Helpers for the billing change feed, whose records can be late, duplicated or out of order."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrate.functions.columns import ColumnOrName
from stayrate.schema import TIMESTAMP

# These columns determine an account's latest change. Both are null for snapshot rows, so any
# change supersedes the snapshot.
CHANGE_ORDER_COLUMNS = ("changed_at", "update_id")
NIGHTLY_RUN_TIME = dt.time(2, 0)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values (nulls lowest).

    Partial aggregation means each task shuffles only one row per key, even for skewed keys.
    """
    value_struct = F.struct(*(name for name in df.columns if name not in key_cols))
    latest_df = df.groupBy(*key_cols).agg(
        F.max_by(value_struct, F.struct(*order_by)).alias("_winner")
    )
    return latest_df.select(*key_cols, "_winner.*").select(*df.columns)


def is_valid_change() -> Column:
    """Check that a change has a non-null ``customer_id`` and ``changed_at``."""
    return F.col("customer_id").isNotNull() & F.col("changed_at").isNotNull()


def arrived_before(cutoff: dt.datetime) -> Column:
    """Check that a change arrived strictly before ``cutoff``, given in the feed's local time."""
    return F.col("arrived_at") < F.lit(cutoff.isoformat()).cast(TIMESTAMP)
