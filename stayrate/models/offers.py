"""Price an offer by comparing each account's expected revenue with and without it."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrate.functions.labels import is_active
from stayrate.models.churn_model import ChurnModel
from stayrate.operators.features import with_peer_deviation
from stayrate.schema import MONEY

ANNUAL_DISCOUNT = Decimal("0.10")


def price_annual_offers(
    model: ChurnModel,
    accounts: DataFrame,
    price_index: DataFrame,
    discount: Decimal = ANNUAL_DISCOUNT,
) -> DataFrame:
    """Score each active month-to-month account as is and on a discounted one-year contract.

    ``expected_gain`` is the change in expected revenue (monthly charges times retention
    probability). It treats the association between contract and churn as causal, so it is
    optimistic. Both scenarios are scored in one pass; ``scored`` is true only if both have a score.
    """
    month_to_month_df = accounts.filter(
        is_active() & (F.col("contract") == "Month-to-month")
    )
    monthly_charges = F.col("monthly_charges")
    offer_df = (
        model.score_accounts(month_to_month_df, price_index)
        .withColumnRenamed("churn_risk_score", "current_score")
        .withColumns(
            {
                "current_charges": monthly_charges,
                "monthly_charges": F.round(
                    monthly_charges * F.lit(1 - discount), 2
                ).cast(MONEY),
                "contract": F.lit("One year"),
            }
        )
        .drop("avg_contract_monthly")
    )
    rescored_df = model.score_features(
        with_peer_deviation(offer_df, model.contract_means)
    )
    has_both_scores = F.col("scored") & F.isnotnull("current_score")

    def expected_revenue(score_col: str, charges_col: str) -> Column:
        return (1 - F.col(score_col)) * F.col(charges_col).cast("double")

    gain = expected_revenue("churn_risk_score", "monthly_charges") - expected_revenue(
        "current_score", "current_charges"
    )
    return rescored_df.select(
        "customer_id",
        F.col("current_charges").alias("monthly_charges"),
        monthly_charges.alias("offer_charges"),
        has_both_scores.alias("scored"),
        F.when(has_both_scores, F.col("current_score")).alias("current_score"),
        F.when(has_both_scores, F.col("churn_risk_score")).alias("offer_score"),
        gain.alias("expected_gain"),
    )
