"""Churn and revenue metrics by segment.

Each function aggregates the accounts once and derives shares and ranks from the aggregates. Null
is treated as its own segment, and strings are matched exactly.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayrate.functions.columns import ColumnOrName
from stayrate.functions.formatting import dollar_label, percent_label
from stayrate.functions.labels import is_active, is_churned, is_labelled
from stayrate.functions.measures import (
    churn_counts,
    decimal_ratio,
    mrr,
    percent,
    safe_divide,
)
from stayrate.operators.lookup import Lookup
from stayrate.operators.ordering import quantile, rank_distinct_values, running_totals
from stayrate.schema import MONEY_TOTAL
from stayrate.sources.storage import materialize


def aggregate_by_attribute(
    accounts: DataFrame,
    attributes: Sequence[str],
    aggs: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute additive aggregates by ``attribute``, ``segment`` and ``group_cols``.

    ``segment`` is the attribute's value cast to a string. Accounts are pre-aggregated by all
    attributes, so the unpivot only expands the much smaller set of distinct combinations.
    """
    string_cols = [
        F.col(attribute).cast("string").alias(attribute) for attribute in attributes
    ]
    return (
        accounts.groupBy(*attributes, *group_cols)
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggs.items()))
        .unpivot([*group_cols, *aggs], string_cols, "attribute", "segment")
        .groupBy("attribute", "segment", *group_cols)
        .agg(*(F.sum(name).alias(name) for name in aggs))
    )


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows by ascending ``order_by``, with a leading 1-based rank column."""
    sortable_row = F.struct(F.struct(*order_by), F.struct(*df.columns).alias("row"))
    return (
        df.orderBy(*order_by)
        .limit(n)
        .agg(F.sort_array(F.collect_list(sortable_row)).alias("entries"))
        .select(F.posexplode("entries"))
        .select((F.col("pos") + 1).alias(rank_col), "col.row.*")
    )


def compute_churn_rates(
    accounts: DataFrame,
    group_cols: Sequence[ColumnOrName],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute labelled and churned account counts, churn rate and ``extra_aggs`` per segment."""
    return (
        accounts.filter(is_labelled())
        .groupBy(*group_cols)
        .agg(*churn_counts(), *extra_aggs)
    )


def compute_label_distribution(
    accounts: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Compute the share of each label, including invalid ones, per segment of each attribute."""
    counts_df = aggregate_by_attribute(
        accounts, attributes, {"accounts": F.count("*")}, ["churn"]
    )
    segment_size = F.sum("accounts").over(Window.partitionBy("attribute", "segment"))
    shares_df = counts_df.withColumn("share", safe_divide("accounts", segment_size))
    return shares_df.withColumnRenamed("attribute", "segment_column")


def compute_relative_risk(
    accounts: DataFrame, baselines: Mapping[str, str]
) -> DataFrame:
    """Divide each segment's churn rate by that of its attribute's baseline segment."""
    aggs = {"accounts": F.count("*"), "churned": F.count_if(is_churned())}
    counts_df = aggregate_by_attribute(
        accounts.filter(is_labelled()), list(baselines), aggs
    )
    rates_df = materialize(counts_df).withColumn(
        "churn_pct", percent("churned", "accounts")
    )
    baseline_map = F.create_map(
        *(F.lit(value) for pair in baselines.items() for value in pair)
    )
    # Safe to broadcast: at most one row per attribute in ``baselines``.
    baseline_rates_df = rates_df.filter(
        F.col("segment") == baseline_map[F.col("attribute")]
    ).select("attribute", F.col("churn_pct").alias("baseline_pct"))
    return rates_df.join(F.broadcast(baseline_rates_df), "attribute", "left").select(
        F.col("attribute").alias("segment_column"),
        "segment",
        "accounts",
        "churn_pct",
        safe_divide("churn_pct", "baseline_pct").alias("relative_risk"),
    )


def get_riskiest_segments(
    accounts: DataFrame, group_cols: Sequence[str], n: int = 10, min_accounts: int = 30
) -> DataFrame:
    """Return the top ``n`` segments by churn rate, among those with at least ``min_accounts``."""
    rates_df = compute_churn_rates(
        accounts.dropna(subset=list(group_cols)),
        group_cols,
        [mrr(is_churned()).alias("lost_mrr")],
    )
    exact_rate = F.col("churned").cast("decimal(13,0)") / F.col("accounts").cast(
        "decimal(24,0)"
    )
    order_by = [-exact_rate, -F.col("accounts"), *map(F.col, group_cols)]
    return rank_top_n(
        rates_df.filter(F.col("accounts") >= min_accounts), order_by, n, "risk_rank"
    )


def tenure_cohort(early_months: int = 6, middle_months: int = 24) -> Column:
    """Bucket tenure into early, middle or loyal, or unknown if it is null or negative."""
    tenure = F.col("tenure")
    return (
        F.when(tenure > middle_months, "loyal")
        .when(tenure > early_months, "middle")
        .when(tenure >= 0, "early")
        .otherwise("unknown")
    )


def price_cohort(cpi_threshold: int = 300) -> Column:
    """Bucket the price index at signup into high or normal, or unknown if it is null."""
    cpi = F.col("cpi_at_signup")
    return (
        F.when(cpi > cpi_threshold, "high")
        .when(cpi.isNull(), "unknown")
        .otherwise("normal")
    )


def with_share_of_churn(rates_df: DataFrame) -> DataFrame:
    """Add each segment's percentage of all churned accounts."""
    # Summing both counts lets Spark reuse the shuffle of ``rates_df`` instead of rescanning.
    totals = rates_df.agg(F.array(F.sum("churned"), F.sum("accounts"))).scalar()
    return rates_df.withColumn("share_of_churn_pct", percent("churned", totals[0]))


def compute_survival_curves(
    accounts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute a Kaplan-Meier survival curve over tenure for each segment.

    ``at_risk`` is the number of accounts that reached a tenure, ``hazard`` is the fraction of them
    that churned at that tenure, and ``survival`` is the probability of staying beyond it. Unlike
    a plain churn rate by tenure, this treats active accounts as right-censored, so recent signups
    are not counted as retained long term.
    """
    tenure_counts_df = compute_churn_rates(
        accounts.filter(F.col("tenure") >= 0), [*group_cols, "tenure"]
    ).drop("churn_pct")
    hazard = F.col("hazard")
    hazards_df = running_totals(
        tenure_counts_df, [F.desc("tenure")], {"at_risk": F.col("accounts")}, group_cols
    ).select(
        *group_cols,
        "tenure",
        "at_risk",
        "churned",
        safe_divide("churned", "at_risk").alias("hazard"),
    )
    # A hazard of 1 leaves no accounts at risk, so it can only occur in a curve's last row.
    log_survival = F.when(hazard < 1, F.log1p(-hazard)).otherwise(0.0)
    survival = F.when(hazard < 1, F.exp("log_survival")).otherwise(0.0)
    curves_df = running_totals(
        hazards_df, ["tenure"], {"log_survival": log_survival}, group_cols
    )
    return curves_df.select(*hazards_df.columns, survival.alias("survival"))


def compute_overpayer_churn_rates(
    accounts: DataFrame, peer_col: str = "contract"
) -> DataFrame:
    """Compute churn rates for accounts billed above their peer group's mean, and for the rest."""
    charges, peer_total, peer_count = map(
        F.col, ("monthly_charges", "peer_total", "peer_count")
    )
    billed_df = accounts.filter(charges.isNotNull()).select(
        "customer_id", peer_col, charges, "churn"
    )
    peer_totals_df = billed_df.groupBy(peer_col).agg(
        F.sum(charges).alias("peer_total"),
        F.count("*").cast("decimal(14,0)").alias("peer_count"),
    )
    # Cross-multiply to compare against the exact mean, which a double cannot represent.
    overpays = (charges * peer_count > peer_total).alias("overpays")
    mean_difference = decimal_ratio(F.sum(charges), F.count("*")) - decimal_ratio(
        F.max(peer_total), F.max(peer_count)
    )
    return compute_churn_rates(
        Lookup.of(peer_totals_df, peer_col).attach(billed_df),
        [peer_col, overpays],
        [mean_difference.cast("double").alias("mean_charge_diff")],
    )


def compare_fiber_to_dsl(
    accounts: DataFrame, segment_col: str = "contract"
) -> DataFrame:
    """Compare fiber and DSL by account count, churn rate and exact median charges per segment."""
    services = {"fiber": "Fiber optic", "dsl": "DSL"}
    group_cols = [segment_col, "internet_service"]
    ranked_charges_df = rank_distinct_values(
        accounts.filter(
            is_labelled() & F.col("internet_service").isin(*services.values())
        ),
        "monthly_charges",
        group_cols,
        [F.count_if(is_churned()).alias("churned")],
    )
    service_stats_df = ranked_charges_df.groupBy(*group_cols).agg(
        F.sum("occurrences").alias("accounts"),
        percent(F.sum("churned"), F.sum("occurrences")).alias("churn_pct"),
        quantile("monthly_charges", "0.5").alias("median_bill"),
    )
    pivoted_df = service_stats_df.groupBy(segment_col).agg(
        *(
            F.max(F.when(F.col("internet_service") == service, F.col(metric))).alias(
                f"{prefix}_{metric}"
            )
            for metric in ("accounts", "churn_pct", "median_bill")
            for prefix, service in services.items()
        )
    )
    fiber_median = F.col("fiber_median_bill")
    dsl_median = F.col("dsl_median_bill")
    return pivoted_df.fillna(0, ["fiber_accounts", "dsl_accounts"]).withColumns(
        {
            "fiber_median_bill": fiber_median.cast("double"),
            "dsl_median_bill": dsl_median.cast("double"),
            "price_gap": (fiber_median - dsl_median).cast("double"),
            "churn_ratio": safe_divide("fiber_churn_pct", "dsl_churn_pct"),
        }
    )


def summarize_revenue(accounts: DataFrame) -> DataFrame:
    """Return monthly and annual recurring revenue in three rows: total, retained and lost."""
    categories = [
        ("Total", "Total Potential MRR", is_labelled()),
        ("Retained", "Retained MRR", is_active()),
        ("Lost", "Lost MRR (Churn)", is_churned()),
    ]
    row_structs = [
        F.struct(
            F.lit(status).alias("status"),
            F.lit(category).alias("category"),
            F.count_if(condition).alias("accounts"),
            mrr(condition).alias("amount"),
            (mrr(condition) * 12).cast("decimal(24,2)").alias("annual_amount"),
            percent(mrr(condition), mrr(is_labelled())).alias("share_pct"),
        )
        for status, category, condition in categories
    ]
    return accounts.agg(F.array(*row_structs).alias("rows")).select(F.inline("rows"))


def compute_revenue_loss(accounts: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Compute MRR, lost MRR and share of total lost MRR per segment of each attribute."""
    aggs = {
        "accounts": F.count("*"),
        "churned": F.count_if(is_churned()),
        "mrr": mrr(),
        "lost_mrr": mrr(is_churned()),
    }
    total_lost_mrr = accounts.filter(is_churned()).agg(mrr()).scalar()
    return (
        aggregate_by_attribute(accounts.filter(is_labelled()), attributes, aggs)
        .withColumnRenamed("attribute", "driver")
        .withColumns(
            {name: F.col(name).cast(MONEY_TOTAL) for name in ("mrr", "lost_mrr")}
        )
        .withColumn("lost_share_pct", percent("lost_mrr", total_lost_mrr))
    )


def format_report_labels(
    accounts: DataFrame, segment_col: str = "contract"
) -> DataFrame:
    """Format each segment's churn rate, mean charges, MRR and lost MRR as display strings."""
    charges = F.col("monthly_charges")
    churn_rate = decimal_ratio(F.count_if(is_churned()) * 100, F.count("*"))
    mean_charges = decimal_ratio(F.sum(charges), F.count(charges))
    return (
        accounts.filter(is_labelled())
        .groupBy(segment_col)
        .agg(
            percent_label(churn_rate).alias("churn_label"),
            dollar_label(mean_charges, places=2, grouped=False).alias(
                "mean_bill_label"
            ),
            dollar_label(mrr()).alias("mrr_label"),
            dollar_label(mrr(is_churned())).alias("lost_mrr_label"),
        )
    )
