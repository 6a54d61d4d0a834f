"""Test the operators that handle data skew without sending a large group to a single task."""

import itertools
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayrate.operators.changes import latest_per_key
from stayrate.operators.lookup import MAX_ROW_BYTES, Lookup
from stayrate.operators.ordering import (
    SLICE,
    assign_range_slices,
    quantile,
    rank_distinct_values,
    running_totals,
)
from tests.comparing import assert_rows_equal
from tests.tables import make_df

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed_rows() -> list[tuple]:
    rng = random.Random(1)
    groups = ["hot"] * 300 + [None] * 90 + ["a", "b", "b", "z"]
    return [
        (group, position, rng.randrange(-50, 50))
        for position, group in enumerate(groups)
    ]


def test_skewed_group_is_split_into_balanced_slices(spark, skewed_rows):
    df = make_df(spark, "g string, place int, amount int", skewed_rows)
    slice_sizes = (
        assign_range_slices(df, ["place"], ["g"]).groupBy(SLICE).count().collect()
    )
    assert max(size for _, size in slice_sizes) < len(skewed_rows) / 3


def test_running_totals_accumulate_across_slices(spark, skewed_rows):
    expected = []
    for group in {row[0] for row in skewed_rows}:
        group_rows = [row for row in reversed(skewed_rows) if row[0] == group]
        sums = list(itertools.accumulate(amount for *_, amount in group_rows))
        expected += [
            (*row, running_sum, sums[-1]) for row, running_sum in zip(group_rows, sums)
        ]

    df = make_df(spark, "g string, place int, amount int", skewed_rows)
    assert_rows_equal(
        running_totals(df, [F.desc("place")], {"sum": F.col("amount")}, ["g"]), expected
    )


def test_quantiles_interpolate_with_tied_values(spark, skewed_rows):
    probabilities = ["0", "0.25", "0.5", "0.9999", "1"]
    df = make_df(
        spark, "g string, place int, amount int", [*skewed_rows, ("a", 0, None)]
    )
    quantiles_df = (
        rank_distinct_values(df, "amount", ["g"])
        .groupBy("g")
        .agg(*(quantile("amount", p).cast("double") for p in probabilities))
    )
    expected = []
    for group in {row[0] for row in skewed_rows}:
        amounts = [amount for key, _, amount in skewed_rows if key == group]
        expected.append((group, *np.quantile(amounts, np.double(probabilities))))
    assert_rows_equal(quantiles_df, expected)


@pytest.mark.parametrize(("max_rows", "is_small"), [(3, True), (2, False)])
def test_lookup_returns_same_rows_with_and_without_broadcast(
    spark, skewed_rows, max_rows, is_small
):
    values = {"hot": Decimal("1.50"), None: Decimal("2.00"), "b": None}
    lookup = Lookup.of(
        make_df(spark, "g string, v decimal(5,2)", values.items()), "g", max_rows
    )
    joined_df = lookup.attach(
        make_df(spark, "g string, place int, amount int", skewed_rows * 2)
    )
    assert lookup.is_small == is_small
    assert_rows_equal(
        joined_df, [(*row, values.get(row[0])) for row in skewed_rows * 2]
    )


def test_large_lookup_distributes_hot_key_across_partitions(spark, skewed_rows):
    lookup = Lookup.of(
        make_df(spark, "g string, v int", [("hot", 1), ("a", 2)]), "g", max_rows=1
    )
    joined_df = lookup.attach(
        make_df(spark, "g string, place int, amount int", skewed_rows)
    )
    partition_sizes = (
        joined_df.groupBy(F.spark_partition_id()).agg(F.count("v")).collect()
    )
    assert max(size for _, size in partition_sizes) < 150


def test_lookup_with_oversized_row_is_not_broadcast(spark):
    df = make_df(spark, "g string, v int", [("x" * MAX_ROW_BYTES, 1)])
    assert not Lookup.of(df, "g").is_small


def test_latest_per_key_preserves_nulls(spark):
    rows = [
        ("a", 1, 1, "old"),
        ("a", 2, 1, "tie"),
        ("a", 2, 2, None),
        ("b", None, None, "only"),
    ]
    df = make_df(spark, "key string, day int, id int, value string", rows)
    assert_rows_equal(latest_per_key(df, ["key"], ["day", "id"]), rows[2:])
