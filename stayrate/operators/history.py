"""Revenue movements and forecasting datasets built from a series of account snapshots.

After deduplication an account has at most one row per snapshot, so per-account windows are small.
Collected date arrays are bounded by the number of calendar dates.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stayrate.functions.labels import CLASSES, is_active, is_churned
from stayrate.functions.measures import mrr
from stayrate.functions.parsing import lifetime_total
from stayrate.operators import features
from stayrate.operators.changes import latest_per_key
from stayrate.schema import INDEX_CHANGE, MONEY_TOTAL, PREDICTORS


def deduplicate_snapshots(history: DataFrame) -> DataFrame:
    """Keep the row with the highest ``row_id`` per account and snapshot, dropping null IDs."""
    rows_with_id = history.filter(F.isnotnull("customer_id"))
    return latest_per_key(rows_with_id, ["snapshot_date", "customer_id"], ["row_id"])


def _snapshot_calendar(history: DataFrame) -> DataFrame:
    """Return each ``snapshot_date`` with its ``previous_date`` and ``next_date``."""
    dates = history.agg(F.sort_array(F.collect_set("snapshot_date")).alias("dates"))
    return dates.select(
        "dates", F.posexplode("dates").alias("place", "snapshot_date")
    ).select(
        "snapshot_date",
        F.get("dates", F.col("place") - 1).alias("previous_date"),
        F.get("dates", F.col("place") + 1).alias("next_date"),
    )


def _customer_history_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy("snapshot_date")


def with_snapshot_index(df: DataFrame, price_index: DataFrame) -> DataFrame:
    """Add the CPI at signup and its increase since, relative to each row's own snapshot date."""
    anchor = features.DEFAULT_ANCHOR
    date = F.col("snapshot_date")
    cpi_by_tenure = features.index_by_tenure(price_index, anchor)
    months_to_anchor = anchor.months_since(F.year(date), F.month(date)).cast("long")
    increase = (F.col("cpi_at_snapshot") - F.col("cpi_at_signup")).cast(INDEX_CHANGE)
    return (
        df.withColumns(
            {
                "snapshot_back": months_to_anchor,
                "signup_back": months_to_anchor + F.col("tenure"),
            }
        )
        .join(
            cpi_by_tenure.toDF("snapshot_back", "cpi_at_snapshot"),
            "snapshot_back",
            "left",
        )
        .join(cpi_by_tenure.toDF("signup_back", "cpi_at_signup"), "signup_back", "left")
        .select(
            *df.columns, "cpi_at_signup", increase.alias("inflation_point_increase")
        )
    )


def build_forecast_dataset(
    history: DataFrame, price_index: DataFrame, deduplicated: DataFrame
) -> DataFrame:
    """Return active accounts with complete predictors and the next snapshot's ``churn`` label.

    ``deduplicated`` is the deduplicated history. All predictors, including the contract means,
    come from the row's own snapshot, and the label is as of ``next_date``.
    """
    cleaned = deduplicated.withColumns(
        {
            "total_charges": lifetime_total(F.col("total_charges")),
            "peers": F.struct("snapshot_date", "contract"),
        }
    )
    next_state = F.lead(F.struct("snapshot_date", "churn")).over(
        _customer_history_window()
    )
    is_consecutive = F.col("following.snapshot_date") == F.col("next_date")
    has_outcome = is_consecutive & F.col("following.churn").isin(*CLASSES)
    labelled = (
        cleaned.withColumn("following", next_state)
        .join(F.broadcast(_snapshot_calendar(history)), "snapshot_date")
        .filter(is_active() & has_outcome)
    )
    enriched = features.with_peer_deviation(
        labelled, features.contract_means(cleaned, "peers")
    )
    return (
        with_snapshot_index(enriched, price_index)
        .dropna(subset=PREDICTORS)
        .select(
            "snapshot_date", "next_date", "customer_id", *PREDICTORS, "following.churn"
        )
    )


def compute_revenue_movements(history: DataFrame) -> DataFrame:
    """Break down the change in active accounts' MRR between consecutive snapshots.

    Only retained and cancelled accounts need their previous row. Gained accounts, and those that
    disappear without a cancellation, are derived as the remainders of the two snapshots' totals.
    """
    calendar = _snapshot_calendar(history)
    charge = F.coalesce("monthly_charges", F.lit(0))
    prev_charge = F.col("earlier.bill")
    active_state = F.when(is_active(), F.struct("snapshot_date", charge.alias("bill")))
    was_active = F.col("earlier.snapshot_date") == F.col("previous_date")
    is_retained = was_active & is_active()
    is_cancelled = was_active & is_churned()

    def sum_if(amount: Column, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0))

    projected = history.select(
        "row_id", "snapshot_date", "customer_id", "monthly_charges", "churn"
    )
    totals_by_date = (
        deduplicate_snapshots(projected)
        .withColumn("earlier", F.lag(active_state).over(_customer_history_window()))
        .join(F.broadcast(calendar), "snapshot_date")
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("snapshot_date", "previous_date")
        .agg(
            F.count_if(is_active()).alias("active"),
            F.count_if(is_retained).alias("stayed"),
            F.count_if(is_cancelled).alias("cancelled"),
            mrr(is_active()).alias("closing_mrr"),
            sum_if(prev_charge, is_retained).alias("stayed_from"),
            sum_if(charge, is_retained).alias("stayed_to"),
            sum_if(charge - prev_charge, is_retained & (charge > prev_charge)).alias(
                "raised_mrr"
            ),
            sum_if(prev_charge - charge, is_retained & (charge < prev_charge)).alias(
                "lowered_mrr"
            ),
            sum_if(prev_charge, is_cancelled).alias("cancelled_mrr"),
        )
    )
    date_window = Window.orderBy("snapshot_date")
    opening_mrr = F.lag("closing_mrr").over(date_window)
    amounts = {
        "opening_mrr": opening_mrr,
        "gained_mrr": F.col("closing_mrr") - F.col("stayed_to"),
        **{
            name: F.col(name) for name in ("raised_mrr", "lowered_mrr", "cancelled_mrr")
        },
        "unexplained_mrr": opening_mrr - F.col("stayed_from") - F.col("cancelled_mrr"),
        "closing_mrr": F.col("closing_mrr"),
    }
    return totals_by_date.select(
        "snapshot_date",
        "previous_date",
        (F.col("active") - F.col("stayed")).alias("gained"),
        "cancelled",
        (
            F.lag("active").over(date_window) - F.col("stayed") - F.col("cancelled")
        ).alias("unexplained"),
        *(amount.cast(MONEY_TOTAL).alias(name) for name, amount in amounts.items()),
    ).filter(F.isnotnull("previous_date"))
