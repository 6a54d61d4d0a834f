"""Engineered account features: deviation from the peer mean charge, and the CPI at signup."""

import datetime as dt
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrate.functions.labels import is_churned, is_labelled
from stayrate.functions.measures import exact_mean, mrr
from stayrate.functions.parsing import is_blank, lifetime_total
from stayrate.operators.lookup import Lookup
from stayrate.schema import FEATURES, INDEX_CHANGE, PREDICTORS


@dataclass(frozen=True)
class SnapshotAnchor:
    """The month in which the snapshot was taken, and the price index level for that month."""

    month: dt.date = dt.date(2024, 1, 1)
    index_level: Decimal = Decimal("308.417")

    def months_since(self, year, month):
        """Return the whole months from a calendar month to the anchor. Accepts ints or Columns."""
        return 12 * (self.month.year - year) + self.month.month - month

    def is_datable(self, tenure: Column) -> Column:
        """Return whether the tenure maps to a signup month in the years 1 to 9999."""
        return tenure.between(
            self.months_since(dt.MAXYEAR, 12), self.months_since(dt.MINYEAR, 1)
        )

    def signup_month(self, tenure: Column) -> Column:
        """Return the first day of the month ``tenure`` months before the anchor."""
        first_day = F.lit(self.month.replace(day=1).isoformat()).cast("date")
        return F.add_months(first_day, -F.when(self.is_datable(tenure), tenure))


DEFAULT_ANCHOR = SnapshotAnchor()


def classify_totals(accounts: DataFrame) -> DataFrame:
    """Return the raw and parsed ``total_charges``, with a status of ok, blank or malformed."""
    raw_total = F.col("raw_total")
    status = (
        F.when(is_blank(raw_total), "blank")
        .when(F.isnull("total_charges"), "malformed")
        .otherwise("ok")
    )
    return (
        accounts.select("customer_id", F.col("total_charges").alias("raw_total"))
        .withColumn("total_charges", lifetime_total(raw_total))
        .withColumn("status", status)
    )


def contract_means(
    accounts: DataFrame, group_col: str = "contract", live: bool = False
) -> Lookup:
    """Return a lookup of the mean monthly charge per peer group. Null contracts form one group.

    The means are materialized once, unless ``live`` keeps them as a lazy query over ``accounts``.
    """
    means = accounts.groupBy(group_col).agg(
        exact_mean("monthly_charges").alias("avg_contract_monthly")
    )
    lookup = Lookup.of(means, group_col)
    return replace(lookup, table=means) if live else lookup


def with_peer_deviation(accounts: DataFrame, means: Lookup) -> DataFrame:
    """Add the mean monthly charge for the account's contract, and its deviation from that mean."""
    deviation = F.col("monthly_charges").cast("double") - F.col("avg_contract_monthly")
    return means.attach(accounts).withColumn("charge_diff_from_avg", deviation)


def index_by_tenure(price_index: DataFrame, anchor: SnapshotAnchor) -> DataFrame:
    """Key the price index by tenure, so that accounts can join to it without date arithmetic.

    The result has one row per calendar month, at most 119,988 in all, and is safe to broadcast. A
    duplicate month fails the job rather than duplicating the accounts that signed up in it.
    """
    date = F.col("observation_date")
    tenure = anchor.months_since(F.year(date), F.month(date))
    error_message = F.concat(
        F.lit("the price index repeats the month "), F.min(date).cast("string")
    )
    cpi = F.when(F.count("*") > 1, F.raise_error(error_message)).otherwise(
        F.min("cpi_value")
    )
    cpi_by_tenure = (
        price_index.filter((F.day(date) == 1) & anchor.is_datable(tenure))
        .groupBy(tenure.alias("tenure"))
        .agg(cpi.alias("cpi_at_signup"))
    )
    return F.broadcast(cpi_by_tenure)


def with_signup_index(
    accounts: DataFrame, price_index: DataFrame, anchor: SnapshotAnchor = DEFAULT_ANCHOR
) -> DataFrame:
    """Add the CPI for the exact signup month, and its increase since then in index points."""
    increase = (F.lit(anchor.index_level) - F.col("cpi_at_signup")).cast(INDEX_CHANGE)
    return accounts.join(index_by_tenure(price_index, anchor), "tenure", "left").select(
        *accounts.columns, "cpi_at_signup", increase.alias("inflation_point_increase")
    )


def find_index_gaps(
    accounts: DataFrame, price_index: DataFrame, anchor: SnapshotAnchor = DEFAULT_ANCHOR
) -> DataFrame:
    """Return the tenures with no CPI value, with the reason and the affected accounts and MRR."""
    totals_by_tenure = accounts.groupBy("tenure").agg(
        F.count("*").alias("accounts"),
        F.count_if(is_churned()).alias("churned"),
        mrr().alias("mrr"),
    )
    cpi_by_tenure = index_by_tenure(price_index, anchor).withColumn(
        "listed", F.lit(True)
    )
    reason = (
        F.when(F.isnull("tenure"), "no_tenure")
        .when(F.isnull("listed"), "month_absent")
        .otherwise("value_missing")
    )
    return (
        totals_by_tenure.join(cpi_by_tenure, "tenure", "left")
        .filter(F.isnull("cpi_at_signup"))
        .select("tenure", reason.alias("reason"), "accounts", "churned", "mrr")
    )


def with_features(
    accounts: DataFrame,
    price_index: DataFrame,
    means: Lookup,
    anchor: SnapshotAnchor = DEFAULT_ANCHOR,
) -> DataFrame:
    """Parse ``total_charges`` and add the four engineered features. No rows are dropped."""
    cleaned = accounts.withColumn(
        "total_charges", lifetime_total(F.col("total_charges"))
    )
    return with_signup_index(with_peer_deviation(cleaned, means), price_index, anchor)


def build_feature_table(
    accounts: DataFrame,
    price_index: DataFrame,
    anchor: SnapshotAnchor = DEFAULT_ANCHOR,
    live: bool = False,
) -> DataFrame:
    """Build the 25-column feature table for analysis and modelling, one row per account."""
    enriched = with_features(
        accounts, price_index, contract_means(accounts, live=live), anchor
    )
    return enriched.select(*FEATURES.names)


def filter_complete_rows(features: DataFrame) -> DataFrame:
    """Drop rows with a null predictor or label."""
    return features.dropna(subset=[*PREDICTORS, "churn"])


def filter_trainable_rows(features: DataFrame) -> DataFrame:
    """Keep the complete rows that are labelled exactly Yes or No."""
    return filter_complete_rows(features.filter(is_labelled()))
