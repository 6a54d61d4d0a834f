"""Streaming jobs that derive features, risk scores and offers from account changes."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayrate.functions.labels import is_active, is_flagged
from stayrate.models.churn_model import ChurnModel
from stayrate.operators import campaigns, features
from stayrate.operators.changes import (
    CHANGE_ORDER_COLUMNS,
    is_valid_change,
    latest_per_key,
)
from stayrate.operators.lookup import Lookup
from stayrate.plans.training import train
from stayrate.schema import (
    DERIVED_FEATURES,
    DOUBLE,
    FEATURES,
    BOOLEAN,
    LONG,
    MONEY,
    RISK_SCORES,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from stayrate.sources.incremental import BatchTable, KeyedTable
from stayrate.sources.storage import cached, fingerprint, new_run_folder
from stayrate.sources.tables import load, get_table_path
from stayrate.streaming.job import StreamJob, replay


class FeatureEnrichment(StreamJob):
    """Deduplicates changes and appends them with the engineered features needed for scoring."""

    source = "subscriber_updates"

    @cached_property
    def enriched(self) -> BatchTable:
        """Changes enriched with feature columns."""
        change_schema = build_schema(
            update_id=LONG, changed_at=TIMESTAMP, arrived_at=TIMESTAMP
        )
        return BatchTable(
            self.spark, self.path("enriched"), StructType([*change_schema, *FEATURES])
        )

    @cached_property
    def contract_means(self) -> Lookup:
        """Mean monthly charges by contract from the snapshot, unaffected by later changes."""
        return features.contract_means(load(self.spark, self.data_dir, "subscribers"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        price_index_df = load(self.spark, self.data_dir, "price_index")
        with cached(batch_df):
            new_changes_df = self.enriched.unseen(batch_df, "update_id", batch_id)
            enriched_df = features.with_features(
                new_changes_df, price_index_df, self.contract_means
            )
            self.enriched.append(enriched_df, batch_id)

    def result(self) -> DataFrame:
        return self.enriched.read().select(
            "update_id", "customer_id", *DERIVED_FEATURES
        )


class CampaignOffers(StreamJob):
    """Records one discount offer per account, priced from its first qualifying change."""

    source = "subscriber_updates"

    @cached_property
    def offers(self) -> KeyedTable:
        """One offer per account, keeping the one with the smallest ``update_id``."""
        schema = build_schema(
            customer_id=TEXT, update_id=LONG, score=DOUBLE, monthly_discount=MONEY
        )
        earliest_order = [F.bitwise_not("update_id")]
        return KeyedTable(
            self.spark, self.path("offers"), schema, ["customer_id"], earliest_order
        )

    @cached_property
    def risky(self) -> KeyedTable:
        """Snapshot, taken at job start, of the risk scores that qualify for an offer."""
        scores_fingerprint = fingerprint(
            self.spark, get_table_path(self.data_dir, "risk_scores")
        )
        location = self.path(f"risky-{scores_fingerprint}")
        return KeyedTable(self.spark, location, RISK_SCORES, ["customer_id"], order=[])

    def set_up(self) -> None:
        scores_df = load(self.spark, self.data_dir, "risk_scores")
        self.risky.seed(
            scores_df.filter(is_flagged(cut=campaigns.DEFAULT_OFFER.min_score))
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return campaigns.filter_eligible_accounts(stream_df).select(
            "customer_id", "update_id", "monthly_charges"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Deduplicate to one change per account so that hot keys do not skew the join.
        with cached(
            latest_per_key(batch_df, self.offers.key, self.offers.order)
        ) as earliest_df:
            self.offers.upsert(
                campaigns.price_offers(earliest_df, self.risky.look_up(earliest_df))
            )

    def result(self) -> DataFrame:
        return self.offers.read()


class RiskScoring(StreamJob):
    """Rescores the churn risk of changed accounts using a saved model."""

    source = "subscriber_updates"

    def __init__(
        self, spark: SparkSession, data_dir: str, output: str, model_location: str
    ):
        super().__init__(spark, data_dir, output)
        self.model = ChurnModel.load(spark, model_location)

    @cached_property
    def scores(self) -> KeyedTable:
        """The latest change and risk score for each account.

        A cancellation clears the score but leaves a tombstone with the change timestamp, so a
        late-arriving older change cannot reactivate the account.
        """
        schema = build_schema(
            customer_id=TEXT,
            update_id=LONG,
            scored=BOOLEAN,
            churn_risk_score=DOUBLE,
            predicted_churn=TEXT,
            changed_at=TIMESTAMP,
            removed=BOOLEAN,
        )
        return KeyedTable(
            self.spark,
            self.path("scores"),
            schema,
            ["customer_id"],
            CHANGE_ORDER_COLUMNS,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_valid_change())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = latest_per_key(batch_df, ["customer_id"], CHANGE_ORDER_COLUMNS)
        scored_df = self.model.score_accounts(
            latest_df, load(self.spark, self.data_dir, "price_index")
        )
        active_only_columns = {
            name: F.when(is_active(), F.col(name))
            for name in ("scored", "churn_risk_score", "predicted_churn")
        }
        is_removed = ~is_active().eqNullSafe(True)
        self.scores.upsert(
            scored_df.withColumns(active_only_columns | {"removed": is_removed})
        )

    def result(self) -> DataFrame:
        return (
            self.scores.read().filter(~F.col("removed")).drop("changed_at", "removed")
        )


def stream_feature_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed and return the engineered features for each distinct change."""
    return replay(FeatureEnrichment, spark, data_dir)


def stream_campaign_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed and return the recorded retention offers."""
    return replay(CampaignOffers, spark, data_dir)


def stream_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model, replay the change feed and return the risk of each changed, active account."""
    model_location = new_run_folder(spark, "model")
    train(spark, data_dir, model_location)
    return replay(RiskScoring, spark, data_dir, model_location=model_location)
