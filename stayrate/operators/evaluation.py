"""Evaluation metrics for churn risk scores.

Each metric accepts any DataFrame with ``churn`` and ``score``, and counts only rows labelled Yes or
No whose score lies in [0, 1]. Yes is the positive class, and a higher score always means riskier.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayrate.functions.labels import (
    CLASSES,
    DECISION_THRESHOLD,
    is_active,
    is_churned,
    is_flagged,
    is_labelled,
    is_probability,
    predicted_label,
)
from stayrate.functions.measures import churn_counts, mrr, percent, safe_divide
from stayrate.operators import ordering
from stayrate.operators.distributions import SKETCH_ACCURACY
from stayrate.schema import MONEY_TOTAL

LOG_LOSS_EPSILON = 1e-15

_NUM_QUANTILES = 2_000


def is_evaluable() -> Column:
    """Return whether the row has a valid label and a score in [0, 1]."""
    return is_labelled() & is_probability()


def join_scores(
    accounts: DataFrame, scores: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``score`` to the accounts on ``customer_id``, ignoring scores outside [0, 1]."""
    return accounts.join(scores.filter(is_probability()), "customer_id", how)


def confusion_cells(
    scored: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return the account count and MRR for each of the four confusion matrix cells."""

    def aggregate_cell(predicted: str, actual: str) -> Column:
        in_cell = (predicted_label(cut=threshold) == predicted) & (
            F.col("churn") == actual
        )
        return F.struct(
            F.lit(predicted).alias("predicted"),
            F.lit(actual).alias("actual"),
            F.count_if(in_cell).alias("accounts"),
            mrr(in_cell).alias("mrr"),
        )

    cells = F.array(
        *(
            aggregate_cell(predicted, actual)
            for predicted in CLASSES
            for actual in CLASSES
        )
    )
    return (
        scored.filter(is_evaluable())
        .agg(cells.alias("cells"))
        .select(F.inline("cells"))
    )


def metrics_at_threshold(
    scored: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return one row with ``tp, fp, fn, tn`` and derived metrics, null on division by zero."""
    flagged = is_flagged(cut=threshold)
    counts = scored.filter(is_evaluable()).agg(
        F.count_if(flagged & is_churned()).alias("tp"),
        F.count_if(flagged & is_active()).alias("fp"),
        F.count_if(~flagged & is_churned()).alias("fn"),
        F.count_if(~flagged & is_active()).alias("tn"),
        F.count("*").alias("accounts"),
    )
    tp, fp, fn, tn = (F.col(name).cast("double") for name in ("tp", "fp", "fn", "tn"))
    return counts.withColumns(
        {
            "accuracy_pct": percent(tp + tn, "accounts"),
            "recall_pct": percent(tp, tp + fn),
            "specificity": safe_divide(tn, tn + fp),
            "ppv": safe_divide(tp, tp + fp),
            "npv": safe_divide(tn, tn + fn),
            "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
            "prevalence": safe_divide(tp + fn, "accounts"),
            "balanced_accuracy": (safe_divide(tp, tp + fn) + safe_divide(tn, tn + fp))
            / 2,
            "kappa": safe_divide(
                2 * (tp * tn - fn * fp), (tp + fp) * (fp + tn) + (tp + fn) * (fn + tn)
            ),
        }
    )


def mean_log_loss(scored: DataFrame) -> DataFrame:
    """Return one row with the log loss and a baseline that always predicts the churn rate."""

    def clipped_log_loss(likelihood: Column) -> Column:
        return -F.log(F.greatest(likelihood, F.lit(LOG_LOSS_EPSILON)))

    score = F.col("score")
    account_count = F.count("*")
    rate = safe_divide(F.count_if(is_churned()), account_count)
    return scored.filter(is_evaluable()).agg(
        account_count.alias("accounts"),
        F.avg(clipped_log_loss(F.when(is_churned(), score).otherwise(1 - score))).alias(
            "log_loss"
        ),
        (rate * clipped_log_loss(rate) + (1 - rate) * clipped_log_loss(1 - rate)).alias(
            "baseline_log_loss"
        ),
    )


def exact_auc(
    scored: DataFrame,
    by: Sequence[str] = (),
    extra_amounts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return ``churned, retained, auc`` per group, with tied scores counting half.

    The AUC is null if either class is missing, and a group appears even if it has no evaluable
    rows. ``extra_amounts`` names per-row amounts to sum over the evaluable rows in the same pass.
    """
    amounts = {
        "churned": is_churned().cast("long"),
        "retained": is_active().cast("long"),
    }
    amounts |= extra_amounts or {}
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in amounts]
    churned = F.col("churned")
    retained = F.col("retained")

    evaluable_amounts = (
        F.when(is_evaluable(), amount).alias(name) for name, amount in amounts.items()
    )
    totals_by_score = (
        scored.select(*by, "score", *evaluable_amounts).groupBy(*by, "score").agg(*sums)
    )
    # Count concordant pairs ("wins"): a churned account outranks the retained accounts with a
    # lower score in its own range slice, and all retained accounts in the preceding slices.
    retained_below = (
        F.sum(retained).over(ordering.running_slice_window(["score"])) - retained / 2
    )
    retained_offset = F.coalesce(
        F.sum(retained).over(ordering.preceding_slices_window()), F.lit(0.0)
    )
    return (
        ordering.assign_range_slices(totals_by_score, ["score"], by)
        .withColumn("wins", churned * retained_below)
        .groupBy(ordering.SLICE, ordering.GROUP, *by)
        .agg(*sums, F.sum("wins").alias("wins"))
        .withColumn("wins", F.col("wins") + churned * retained_offset)
        .groupBy(*by)
        .agg(*sums, F.sum("wins").alias("wins"))
        .withColumn("auc", safe_divide("wins", churned.cast("double") * retained))
        .drop("wins")
    )


def approx_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``churned, retained, auc`` per group, within 0.001, in one pass with no input sort.

    Each class is approximated by 2,000 of its own quantiles. This shifts its CDF by at most
    1/4,000 plus the sketch error, regardless of score distribution or ties, so the AUC error is
    bounded by the sum of the two classes' shifts.
    """
    midpoints = (f"{(i + 0.5) / _NUM_QUANTILES}D" for i in range(_NUM_QUANTILES))
    probabilities = F.expr(f"array({', '.join(midpoints)})")

    def sketch_class(name: str, in_class: Column) -> list[Column]:
        score = F.when(in_class & is_probability(), F.col("score"))
        quantiles = F.percentile_approx(score, probabilities, SKETCH_ACCURACY)
        return [F.count(score).alias(name), quantiles.alias(f"{name}_points")]

    group_cols = [*by, "churned", "retained"]
    stacked_quantiles = F.stack(
        F.lit(2), F.lit(True), "churned_points", F.lit(False), "retained_points"
    )
    is_positive = F.col("is_yes")
    score_window = Window.partitionBy(*group_cols).orderBy("score")
    retained_below = F.sum("no").over(score_window) - F.col("no") / 2
    return (
        scored.groupBy(*by)
        .agg(
            *sketch_class("churned", is_churned()),
            *sketch_class("retained", is_active()),
        )
        .select(*group_cols, stacked_quantiles.alias("is_yes", "points"))
        .select(*group_cols, is_positive, F.explode_outer("points").alias("score"))
        .groupBy(*group_cols, "score")
        .agg(
            F.count(F.when(is_positive, F.col("score"))).alias("yes"),
            F.count(F.when(~is_positive, F.col("score"))).alias("no"),
        )
        .withColumn("wins", F.col("yes") * retained_below)
        .groupBy(*group_cols)
        .agg(safe_divide(F.sum("wins"), F.sum("yes") * F.sum("no")).alias("auc"))
    )


def cumulative_counts_by_threshold(
    scored: DataFrame,
    extra_aggs: Mapping[str, Column] | None = None,
    with_origin: bool = False,
) -> DataFrame:
    """Return one row per distinct ``min_score``, counting the accounts scoring at or above it.

    ``tp`` and ``fp`` count the churned and retained accounts, ``point_no`` numbers the thresholds
    in descending order, and ``extra_aggs`` names additional aggregates to accumulate. Each also
    gets a ``_total`` column. ``with_origin`` adds point 0, with a null score and nothing flagged.
    """
    aggregates = {"tp": F.count_if(is_churned()), "fp": F.count_if(is_active())} | dict(
        extra_aggs or {}
    )
    totals_by_score = (
        scored.filter(is_evaluable())
        .groupBy(F.col("score").alias("min_score"))
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    )
    if with_origin:
        zero_cols = [F.lit(0).alias(name) for name in aggregates]
        origin = scored.sparkSession.range(1, numPartitions=1).select(zero_cols)
        totals_by_score = totals_by_score.unionByName(origin, allowMissingColumns=True)
    amounts = {name: F.col(name) for name in aggregates}
    amounts["point_no"] = F.isnotnull("min_score").cast("int")
    return ordering.running_totals(
        totals_by_score, [F.desc_nulls_first("min_score")], amounts
    )


def roc_points(scored: DataFrame) -> DataFrame:
    """Return the full ROC curve: the origin plus one point per distinct score."""
    return cumulative_counts_by_threshold(scored, with_origin=True).select(
        "point_no",
        "min_score",
        "tp",
        "fp",
        safe_divide("tp", "tp_total").alias("sensitivity"),
        safe_divide(F.col("fp_total") - F.col("fp"), "fp_total").alias("specificity"),
    )


def find_threshold_for_recall(
    scored: DataFrame, min_recall: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Return the highest threshold that reaches ``min_recall``, or no rows if nobody churned."""
    tp = F.col("tp")
    flagged = F.col("tp") + F.col("fp")
    total_churned = F.col("tp_total")
    return (
        cumulative_counts_by_threshold(scored)
        .filter(
            (total_churned > 0)
            & (tp * min_recall.denominator >= total_churned * min_recall.numerator)
        )
        .select(
            "min_score",
            flagged.alias("flagged"),
            tp.alias("caught"),
            percent(tp, total_churned).alias("recall_pct"),
            percent(tp, flagged).alias("precision_pct"),
        )
        .orderBy(F.desc("min_score"))
        .limit(1)
    )


def lift_by_band(scored: DataFrame, num_bands: int = 10) -> DataFrame:
    """Return predicted and actual churn for equal-sized bands of accounts, highest scores first.

    ``lift`` is the band's churn rate divided by the overall rate, and ``captured_pct`` is the
    cumulative share of all churners up to and including the band. Ties are broken by customer ID.
    """
    ranked = ordering.running_totals(
        scored.filter(is_evaluable()).select("customer_id", "churn", "score"),
        [F.desc("score"), "customer_id"],
        {"place": F.lit(1), "caught": is_churned().cast("int")},
    )
    band = (
        F.call_function("div", (F.col("place") - 1) * num_bands, F.col("place_total"))
        + 1
    )
    rate = safe_divide(F.count_if(is_churned()), F.count("*"))
    return ranked.groupBy(band.cast("int").alias("band")).agg(
        *churn_counts(),
        (F.avg("score") * 100).alias("forecast_pct"),
        safe_divide(
            rate, safe_divide(F.max("caught_total"), F.max("place_total"))
        ).alias("lift"),
        percent(F.max("caught"), F.max("caught_total")).alias("captured_pct"),
    )


def metrics_by_segment(
    scored: DataFrame, by: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return the AUC, the recall at the threshold and the false negatives' MRR per segment."""
    flagged = is_flagged(cut=threshold)
    amounts = {
        "caught": (is_churned() & flagged).cast("long"),
        "missed_mrr": F.when(is_churned() & ~flagged, F.col("monthly_charges")),
    }
    return exact_auc(scored.filter(is_evaluable()), by, amounts).select(
        *by,
        (F.col("churned") + F.col("retained")).alias("accounts"),
        "churned",
        "auc",
        percent("caught", "churned").alias("recall_pct"),
        F.col("missed_mrr").cast(MONEY_TOTAL),
    )
