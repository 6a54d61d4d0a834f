"""Running totals and exact quantiles over groups of any size.

A plain window sorts a whole group in one task. Here the rows are range-partitioned into evenly
sized slices, a window runs within each slice, and the preceding slices' totals are added as offsets.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stayrate.functions.columns import ColumnOrName
from stayrate.sources.storage import materialize

SLICE, GROUP = "_slice", "_group"


def assign_range_slices(
    rows: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Range-partition the rows, adding ``SLICE`` (partition ID) and ``GROUP`` (non-null ``by`` key).

    Within a group, every row of a slice sorts before every row of a higher slice. The range
    boundaries are resampled each time the DataFrame is planned, so use it once or materialize it.
    """
    return rows.repartitionByRange(*by, *order).withColumns(
        {SLICE: F.spark_partition_id(), GROUP: F.struct(*by) if by else F.lit(0)}
    )


def running_slice_window(order: Sequence[ColumnOrName]) -> WindowSpec:
    """Return a window over the same group and slice, up to and including the current row."""
    slice_window = Window.partitionBy(SLICE, GROUP).orderBy(*order)
    return slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_slices_window() -> WindowSpec:
    """Return a window over the group's preceding slices. Expects one row per group and slice."""
    return (
        Window.partitionBy(GROUP)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_totals(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    amounts: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each amount's running sum, and its group total as ``<name>_total``.

    Amounts must be non-null and ``order`` must be unique within a group; aggregate tied rows
    first, or append a key as a tiebreaker.
    """
    sliced = materialize(
        assign_range_slices(rows.withColumns(dict(amounts)), order, by)
    )
    preceding_window = preceding_slices_window()
    running_window = running_slice_window(order)

    # Only groups that span a slice boundary need offsets, and a slice holds at most two of those,
    # so this table is bounded by twice the number of shuffle partitions.
    offsets = (
        sliced.groupBy(SLICE, GROUP)
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            SLICE,
            GROUP,
            F.count("*").over(_with_unbounded_frame(preceding_window)).alias("_slices"),
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in amounts
            ),
            *(
                F.sum(name)
                .over(_with_unbounded_frame(preceding_window))
                .alias(f"_all_{name}")
                for name in amounts
            ),
        )
        .filter(F.col("_slices") > 1)
    )

    sum_cols = []
    for name in amounts:
        running_sum = F.sum(name).over(running_window) + F.coalesce(
            f"_before_{name}", F.lit(0)
        )
        total = F.coalesce(
            f"_all_{name}", F.sum(name).over(_with_unbounded_frame(running_window))
        )
        sum_cols += [running_sum.alias(name), total.alias(f"{name}_total")]
    passthrough_cols = [name for name in rows.columns if name not in amounts]
    return sliced.join(F.broadcast(offsets), [SLICE, GROUP], "left").select(
        *passthrough_cols, *sum_cols
    )


def rank_distinct_values(
    rows: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group and distinct non-null value, as input for ``quantile``.

    ``occurrences`` is the value's count, ``position`` is the rank of its last occurrence in
    ascending order, and ``extra_aggs`` are additional aggregates over its rows.
    """
    value_counts = (
        rows.filter(F.col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("occurrences"), *extra_aggs)
    )
    return running_totals(
        value_counts, [value_col], {"position": F.col("occurrences")}, by
    )


def quantile(value_col: str, probability: str) -> Column:
    """Aggregate ``rank_distinct_values`` output to an exact quantile, interpolated at p(n - 1).

    ``probability`` is a decimal string with up to four places, so monetary quantiles stay exact.
    """
    target_index = (F.col("position_total") - 1) * F.lit(Decimal(probability))
    lower = F.min(F.when(F.col("position") > F.floor(target_index), F.col(value_col)))
    upper = F.min(F.when(F.col("position") > F.ceil(target_index), F.col(value_col)))
    fraction = F.max(target_index - F.floor(target_index)).cast("decimal(4,4)")
    return lower + fraction * (upper - lower)
