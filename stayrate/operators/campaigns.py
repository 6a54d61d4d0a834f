"""Retention campaigns: discount targeting, and the cost and savings at each score threshold."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrate.functions.labels import (
    DECISION_THRESHOLD,
    is_active,
    is_churned,
    is_flagged,
)
from stayrate.functions.measures import ceil_fraction, mrr
from stayrate.functions.parsing import lifetime_total
from stayrate.operators.distributions import SKETCH_ACCURACY
from stayrate.operators.evaluation import (
    is_evaluable,
    join_scores,
    cumulative_counts_by_threshold,
)
from stayrate.operators.ordering import rank_distinct_values, running_totals
from stayrate.schema import MONEY, MONEY_TOTAL
from stayrate.sources.storage import materialize

# The aggressive, balanced and conservative thresholds.
STANDARD_THRESHOLDS = (Decimal("0.30"), Decimal("0.55"), Decimal("0.80"))
DEFAULT_TOP_FRACTION = Fraction(1, 4)

_PRECISE_MONEY_TYPE = "decimal(26,4)"


@dataclass(frozen=True)
class Offer:
    """A discount for active accounts whose score and lifetime total strictly exceed the minimums."""

    discount: Decimal = Decimal("0.15")
    min_score: float = DECISION_THRESHOLD
    min_total: Decimal = Decimal(1000)


DEFAULT_OFFER = Offer()


def filter_eligible_accounts(
    accounts: DataFrame, offer: Offer = DEFAULT_OFFER
) -> DataFrame:
    """Parse ``total_charges`` as money and keep active accounts above the offer's minimum total."""
    parsed_df = accounts.withColumn(
        "total_charges", lifetime_total(F.col("total_charges"))
    )
    return parsed_df.filter(
        is_active() & (F.col("total_charges") > F.lit(offer.min_total))
    )


def price_offers(
    accounts: DataFrame, scores: DataFrame, offer: Offer = DEFAULT_OFFER
) -> DataFrame:
    """Return accounts above the offer's minimum score, with their score and ``monthly_discount``."""
    discount = F.round(F.col("monthly_charges") * F.lit(offer.discount), 2).cast(MONEY)
    high_risk_df = scores.filter(is_flagged(cut=offer.min_score))
    return join_scores(accounts, high_risk_df).withColumn("monthly_discount", discount)


def _campaign_return_columns(offer: Offer) -> list[Column]:
    """Build return metrics, assuming flagged accounts all get the discount and are all retained."""
    discount_cost = (
        F.col("flagged_mrr").cast(MONEY_TOTAL) * F.lit(offer.discount)
    ).cast(_PRECISE_MONEY_TYPE)
    revenue_saved = F.col("caught_mrr").cast(MONEY_TOTAL)
    return [
        discount_cost.alias("discount_cost"),
        revenue_saved.alias("revenue_saved"),
        (revenue_saved - discount_cost).cast(_PRECISE_MONEY_TYPE).alias("net_gain"),
    ]


def returns_at_thresholds(
    scored: DataFrame,
    thresholds: Sequence[Decimal] = STANDARD_THRESHOLDS,
    offer: Offer = DEFAULT_OFFER,
) -> DataFrame:
    """Compute cost, saved revenue and net gain of flagging scores strictly above each threshold."""
    scale = max(-threshold.as_tuple().exponent for threshold in thresholds)

    def aggregate_at_threshold(threshold: Decimal) -> Column:
        flagged = is_flagged(cut=float(threshold))
        return F.struct(
            F.lit(threshold).cast(f"decimal({scale + 1},{scale})").alias("threshold"),
            F.count_if(flagged).alias("flagged"),
            F.count_if(flagged & is_churned()).alias("caught"),
            mrr(flagged).alias("flagged_mrr"),
            mrr(flagged & is_churned()).alias("caught_mrr"),
        )

    return (
        scored.filter(is_evaluable() & is_flagged(cut=float(min(thresholds))))
        .agg(F.array(*map(aggregate_at_threshold, thresholds)).alias("cuts"))
        .select(F.inline("cuts"))
        .select("threshold", "flagged", "caught", *_campaign_return_columns(offer))
    )


def find_most_profitable_threshold(
    scored: DataFrame, offer: Offer = DEFAULT_OFFER
) -> DataFrame:
    """Find the distinct score that maximises net gain as ``min_score``; ties go to the highest."""
    thresholds_df = cumulative_counts_by_threshold(
        scored, {"flagged_mrr": mrr(), "caught_mrr": mrr(is_churned())}
    )
    flagged = F.col("tp") + F.col("fp")
    true_positives = F.col("tp")
    return (
        thresholds_df.select(
            "min_score",
            flagged.alias("flagged"),
            true_positives.alias("caught"),
            *_campaign_return_columns(offer),
        )
        .orderBy(F.desc("net_gain"), F.desc("min_score"))
        .limit(1)
    )


def select_top_risk_fraction(
    scored: DataFrame, fraction: Fraction = DEFAULT_TOP_FRACTION
) -> DataFrame:
    """Return the top ceil(n * fraction) accounts by score, then ID, with rank and running revenue.

    The exact cutoff is computed from per-score counts, so only rows at or above it are sorted.
    """
    scores_df = materialize(scored.select("customer_id", "score", "monthly_charges"))
    target_count = ceil_fraction(F.col("position_total"), fraction)
    top_n, min_score = (
        rank_distinct_values(scores_df, "score")
        .filter(F.col("position") > F.col("position_total") - target_count)
        .agg(F.max(target_count), F.min("score"))
        .first()
    )
    ranked_df = running_totals(
        scores_df.filter(F.col("score") >= min_score),
        [F.desc("score"), "customer_id"],
        {"risk_rank": F.lit(1), "running_mrr": F.coalesce("monthly_charges", F.lit(0))},
    )
    return ranked_df.filter(F.col("risk_rank") <= top_n).select(
        "customer_id",
        "risk_rank",
        "score",
        "monthly_charges",
        F.col("running_mrr").cast(MONEY_TOTAL),
    )


def sketched_cutoff(
    scored: DataFrame, fraction: Fraction = DEFAULT_TOP_FRACTION
) -> DataFrame:
    """Approximate the top fraction's score cutoff, with the exact count and revenue at or above it."""
    scores_df = materialize(scored.select("score", "monthly_charges"))
    approx_cutoff = F.percentile_approx("score", float(1 - fraction), SKETCH_ACCURACY)
    min_score = F.lit(scores_df.agg(approx_cutoff).first()[0]).cast("double")
    flagged = F.col("score") >= min_score
    return scores_df.agg(
        F.count("*").alias("accounts"),
        min_score.alias("min_score"),
        F.count_if(flagged).alias("flagged"),
        mrr(flagged).alias("flagged_mrr"),
    ).filter(F.col("accounts") > 0)


def risk_cube(scored: DataFrame, first: str, second: str) -> DataFrame:
    """Aggregate accounts, flags and expected loss by both columns, by each alone, and overall."""
    expected_loss = F.sum(F.col("score") * F.col("monthly_charges"))
    # Pre-aggregate so the cube expands one row per group instead of one per account.
    aggregated_df = scored.groupBy(first, second).agg(
        F.count("*").alias("accounts"),
        F.count_if(is_flagged()).alias("flagged"),
        F.sum("score").alias("score"),
        mrr().alias("mrr"),
        expected_loss.alias("expected_loss"),
    )
    # A placeholder row ensures the grand total row exists even for empty input.
    placeholder_df = scored.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("accounts")
    )
    grouped_by = F.get(
        F.lit(["both", first, second, "none"]), F.grouping_id().cast("int")
    )
    return (
        aggregated_df.unionByName(placeholder_df, allowMissingColumns=True)
        .cube(first, second)
        .agg(
            grouped_by.alias("grouped_by"),
            F.sum("accounts").alias("accounts"),
            F.coalesce(F.sum("flagged"), F.lit(0)).alias("flagged"),
            F.try_divide(F.sum("score"), F.sum("accounts")).alias("mean_score"),
            F.coalesce(F.sum("mrr"), F.lit(0)).cast(MONEY_TOTAL).alias("mrr"),
            F.coalesce(F.sum("expected_loss"), F.lit(0.0)).alias("expected_loss"),
        )
        .filter((F.col("accounts") > 0) | (F.col("grouped_by") == "none"))
        .select(
            "grouped_by",
            first,
            second,
            "accounts",
            "flagged",
            "mean_score",
            "mrr",
            "expected_loss",
        )
    )
