"""Distribution drift of each predictor between a baseline and a current feature dataset."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrate.functions.measures import safe_divide
from stayrate.operators.ordering import running_totals
from stayrate.schema import NUMERIC_PREDICTORS, PREDICTORS


def _unpivot_predictors(df: DataFrame, side: str) -> DataFrame:
    """Unpivot to one row per input row and predictor, with the value in ``number`` or ``level``."""

    def predictor_struct(name: str) -> Column:
        is_numeric = name in NUMERIC_PREDICTORS
        null_value = F.lit(None)
        return F.struct(
            F.lit(name).alias("predictor"),
            (F.col(name) if is_numeric else null_value).cast("double").alias("number"),
            (null_value if is_numeric else F.col(name)).cast("string").alias("level"),
        )

    return df.select(
        F.lit(side).alias("side"), F.inline(F.array(*map(predictor_struct, PREDICTORS)))
    )


def compute_drift_distances(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Return each predictor's value and null counts per side, exact ``distance`` and ``unseen``.

    ``distance`` is the Kolmogorov-Smirnov statistic for numeric predictors and the total variation
    distance for categorical ones. ``unseen`` counts current values outside the baseline's range or
    levels. Both are null if either side has no non-null values.

    Value counts are pre-aggregated before the shuffle, then accumulated over range partitions.
    """
    sides = {"baseline": baseline, "current": current}
    has_value = F.isnotnull("number") | F.isnotnull("level")
    # Placeholder rows with a null side ensure every predictor appears even for empty input.
    placeholder_df = baseline.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(PREDICTORS))).alias("predictor")
    )
    value_counts_df = (
        _unpivot_predictors(baseline, "baseline")
        .union(_unpivot_predictors(current, "current"))
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("predictor", "number", "level")
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in sides))
    )
    non_null_counts = {
        side: F.when(has_value, F.col(side)).otherwise(0) for side in sides
    }
    running_total_inputs = {
        f"{side}_through": count for side, count in non_null_counts.items()
    }
    cumulative_df = running_totals(
        value_counts_df, ["number", "level"], running_total_inputs, ["predictor"]
    )

    def abs_proportion_diff(counts: dict[str, Column]) -> Column:
        baseline_proportion, current_proportion = (
            safe_divide(counts[side], f"{side}_through_total") for side in sides
        )
        return F.abs(baseline_proportion - current_proportion)

    is_numeric = F.col("predictor").isin(*NUMERIC_PREDICTORS)
    cumulative_counts = {side: F.col(f"{side}_through") for side in sides}
    distance = F.when(
        is_numeric, F.max(abs_proportion_diff(cumulative_counts))
    ).otherwise(F.sum(abs_proportion_diff(non_null_counts)) / 2)
    is_out_of_range = cumulative_counts["baseline"].isin(
        F.lit(0), F.col("baseline_through_total")
    )
    is_unseen = (F.col("baseline") == 0) & (is_out_of_range | ~is_numeric)
    unseen_count = F.sum(F.when(is_unseen, non_null_counts["current"]).otherwise(0))
    return cumulative_df.groupBy("predictor").agg(
        *(F.sum(non_null_counts[side]).alias(f"{side}_values") for side in sides),
        *(
            F.sum(F.col(side) - non_null_counts[side]).alias(f"{side}_nulls")
            for side in sides
        ),
        distance.alias("distance"),
        F.when(distance.isNotNull(), unseen_count).alias("unseen"),
    )
