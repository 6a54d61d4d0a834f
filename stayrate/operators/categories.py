"""Categorical levels and dummy encoding as long-format DataFrames, for any cardinality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrate.operators.ordering import running_totals
from stayrate.operators.segments import aggregate_by_attribute
from stayrate.schema import NUMERIC_PREDICTORS, TEXT_PREDICTORS


def count_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name, level_name, accounts`` for each distinct non-null value per column."""
    counts_df = aggregate_by_attribute(df, columns, {"accounts": F.count("*")})
    return counts_df.filter(F.isnotnull("segment")).toDF(
        "column_name", "level_name", "accounts"
    )


def index_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign each column's levels a 1-based index in code point order."""
    indexed_df = running_totals(
        count_levels(df, columns),
        ["level_name"],
        {"level_no": F.lit(1)},
        ["column_name"],
    )
    return indexed_df.select(
        "column_name", "level_name", F.col("level_no").cast("int"), "accounts"
    )


def long_design_matrix(df: DataFrame, drop_baseline: bool = True) -> DataFrame:
    """Return ``customer_id, feature, feature_value`` for each numeric predictor and nonzero dummy.

    Dummies are named ``column=level``. Each column's smallest level is its baseline and is
    dropped. Pass ``drop_baseline=False`` for full one-hot encoding.
    """
    baselines = df.agg(*(F.min(name).alias(name) for name in TEXT_PREDICTORS)).first()

    def feature_struct(feature: Column, value: Column) -> Column:
        return F.struct(
            feature.alias("feature"), value.cast("double").alias("feature_value")
        )

    def dummy_name(name: str) -> Column:
        feature = F.concat(F.lit(f"{name}="), name)
        return (
            F.when(F.col(name) != baselines[name], feature)
            if drop_baseline
            else feature
        )

    feature_structs = F.array(
        *(feature_struct(F.lit(name), F.col(name)) for name in NUMERIC_PREDICTORS),
        *(feature_struct(dummy_name(name), F.lit(1)) for name in TEXT_PREDICTORS),
    )
    return df.select("customer_id", F.inline(feature_structs)).filter(
        F.isnotnull("feature")
    )
