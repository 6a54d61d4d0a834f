"""Validate price index data and track its revisions across API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrate.sources import index_json

# Sort key for the revisions of a month's value; the highest is the latest.
REVISION_ORDER = ("fetched_at", "fetch_id", "element_no")


def audit_responses(responses: DataFrame) -> DataFrame:
    """Return response and observation counts and the last fetch ID per series, outcome and status."""
    return responses.groupBy("series_id", "outcome", "http_status").agg(
        F.count("*").alias("responses"),
        F.coalesce(F.sum(F.array_size("observations")), F.lit(0)).alias("observations"),
        F.max(F.struct("fetched_at", "fetch_id"))["fetch_id"].alias("last_fetch_id"),
    )


def filter_valid_observations(responses: DataFrame) -> DataFrame:
    """Return observations with both a date and a value, so a null never overwrites a known value."""
    return index_json.flatten(responses).dropna(
        subset=["observation_date", "cpi_value"]
    )


def compare_releases(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Return each current month with its previous value, marked inserted, updated or unchanged."""
    previous_values = previous.select(
        "observation_date",
        F.col("cpi_value").alias("previous_value"),
        F.lit(True).alias("known"),
    )
    change_kind = (
        F.when(F.isnull("known"), "inserted")
        .when(F.equal_null("cpi_value", "previous_value"), "unchanged")
        .otherwise("updated")
    )
    return current.join(previous_values, "observation_date", "left").select(
        "observation_date",
        "cpi_value",
        "previous_value",
        change_kind.alias("change_kind"),
    )


def require_unique_months(price_index: DataFrame) -> None:
    """Raise ``ValueError`` if the price index contains a duplicate month."""
    duplicate = (
        price_index.groupBy("observation_date")
        .count()
        .filter(F.col("count") > 1)
        .first()
    )
    if duplicate:
        raise ValueError(
            f"the price index repeats the month {duplicate.observation_date}"
        )
