"""Test that splits, folds and samples have exact sizes and are randomized but reproducible."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from stayrate.operators import sampling
from stayrate.plans import exploration, preparation
from stayrate.plans.preparation_sql import MODEL_ROWS
from tests.comparing import run_sql
from tests.tables import make_df

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def make_labeled_rows(**class_sizes: int) -> list[tuple[str, str]]:
    return [
        (f"{label}-{n:05}", label)
        for label, size in class_sizes.items()
        for n in range(size)
    ]


def get_folds_by_customer(
    spark, rows, partitions: int = 1, **split_options
) -> dict[str, int | None]:
    df = make_df(spark, "customer_id string, churn string", rows).repartition(
        partitions
    )
    assigned_df = sampling.assign_split(df, sampling.SplitConfig(**split_options))
    return dict(assigned_df.select("customer_id", "fold").collect())


@pytest.mark.parametrize(
    ("no", "yes", "training"),
    [
        (5174, 1869, (3622, 1309)),
        (1001, 10, (701, 7)),
        (4, 1, (3, 1)),
        (20, 0, (14, 0)),
    ],
)
def test_class_counts_are_exact_and_folds_are_balanced(spark, no, yes, training):
    folds = get_folds_by_customer(spark, make_labeled_rows(No=no, Yes=yes, Pending=3))
    assert len(folds) == no + yes
    for label, expected in zip(("No", "Yes"), training):
        counts = Counter(fold for key, fold in folds.items() if key.startswith(label))
        fold_sizes = [counts[fold] for fold in range(1, 11)]
        assert sum(fold_sizes) == expected and max(fold_sizes) - min(fold_sizes) <= 1


def test_empty_input_returns_empty_split(spark):
    assert get_folds_by_customer(spark, []) == {}


def test_split_config_sets_train_share_and_fold_count(spark):
    folds = get_folds_by_customer(
        spark, make_labeled_rows(No=100), train_share=Fraction(3, 5), folds=3
    )
    assert Counter(folds.values()) == {1: 20, 2: 20, 3: 20, None: 40}


def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    rows = make_labeled_rows(No=700, Yes=300)
    folds = get_folds_by_customer(spark, rows)
    assert get_folds_by_customer(spark, rows[::-1], partitions=7) == folds
    assert get_folds_by_customer(spark, rows, seed=43) != folds
    folds_in_id_order = [folds[key] or 0 for key in sorted(folds)]
    assert abs(np.corrcoef(folds_in_id_order, range(len(rows)))[0, 1]) < 0.1


def test_split_handles_duplicate_and_null_ids(spark):
    rows = (
        [("HOT", "No")] * 400
        + [(None, "No")] * 100
        + [(None, "Yes")] * 10
        + make_labeled_rows(No=500)
    )

    def count_assignments(input_df):
        numbered_df = sampling.number_duplicates(input_df)
        assigned_df = sampling.assign_split(
            numbered_df, key=["customer_id", sampling.COPY_NO_COL]
        )
        return Counter(assigned_df.select("customer_id", "churn", "split").collect())

    df = make_df(spark, "customer_id string, churn string", rows)
    assignment_counts = count_assignments(df)
    train_counts = Counter(
        row.churn for row in assignment_counts.elements() if row.split == "train"
    )
    assert train_counts == {"No": 700, "Yes": 7}
    assert 250 < assignment_counts["HOT", "No", "train"] < 310
    assert count_assignments(df.repartition(5)) == assignment_counts


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_stratified_split_and_folds_are_consistent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, model_rows = run_sql(f"SELECT customer_id, churn FROM ({MODEL_ROWS})", data_dir)
    split_rows = preparation.stratified_split(spark, data_dir).collect()
    fold_rows = preparation.stratified_folds(spark, data_dir).collect()
    for assignments in (split_rows, fold_rows):
        assert sorted(row[:2] for row in assignments) == sorted(model_rows)
    train_rows = {row[:2] for row in split_rows if row.split == "train"}
    assert train_rows == {row[:2] for row in fold_rows if row.fold}
    for label, size in Counter(churn for _, churn in model_rows).items():
        assert sum(churn == label for _, churn in train_rows) == math.ceil(
            Fraction(7 * size, 10)
        )


def test_scatter_sample_weights_sum_to_class_sizes(spark, medium_dir, awkward_dir):
    sql = """
        SELECT customer_id, churn, tenure, monthly_charges FROM subscribers
        WHERE churn IN ('Yes', 'No') AND tenure + monthly_charges IS NOT NULL
    """
    for data_dir in (medium_dir, awkward_dir):
        _, points = run_sql(sql, data_dir)
        sample = exploration.scatter_sample(spark, data_dir).collect()
        assert {row[:4] for row in sample} <= set(points)
        for label, size in Counter(point[1] for point in points).items():
            weights = {
                row.customer_id: row.weight for row in sample if row.churn == label
            }
            assert (len(weights), sum(weights.values())) == (
                min(size, 1000),
                pytest.approx(size),
            )
