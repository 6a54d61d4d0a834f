"""Streaming churn metrics computed from the change feed.

Each micro-batch updates the totals incrementally, retracting the previous state of every affected
account and adding its new state. Aggregates are never recomputed from scratch.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrate.functions.labels import is_active, is_churned, is_labelled
from stayrate.functions.measures import percent
from stayrate.operators.changes import CHANGE_ORDER_COLUMNS, is_valid_change
from stayrate.schema import (
    DATE,
    BOOLEAN,
    LONG,
    MONEY,
    MONEY_TOTAL,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from stayrate.sources.incremental import BatchTable, KeyedTable, TotalsTable
from stayrate.sources.storage import cached
from stayrate.sources.tables import load
from stayrate.streaming.job import StreamJob, replay

LATE_AFTER_HOURS = 24

_INITIAL_BATCH_ID = -1
_STATE_COLUMNS = {
    "customer_id": TEXT,
    "changed_at": TIMESTAMP,
    "update_id": LONG,
    "churn": TEXT,
    "monthly_charges": MONEY,
}


def _signed_count(condition: Column) -> Column:
    return F.when(condition, F.col("sign"))


def _signed_charges(condition: Column) -> Column:
    return F.when(condition, F.col("sign") * F.col("monthly_charges"))


class ContractChurn(StreamJob):
    """Maintains churn and revenue totals by contract, seeded from the snapshot."""

    source = "subscriber_updates"

    @cached_property
    def states(self) -> KeyedTable:
        """The current contract, churn label and monthly charges of each account."""
        schema = build_schema(**_STATE_COLUMNS, contract=TEXT)
        return KeyedTable(
            self.spark,
            self.path("states"),
            schema,
            ["customer_id"],
            CHANGE_ORDER_COLUMNS,
        )

    @cached_property
    def totals(self) -> TotalsTable:
        """Dashboard totals by contract, updated on every batch."""
        schema = build_schema(
            contract=TEXT,
            accounts=LONG,
            churned=LONG,
            retained_mrr=MONEY_TOTAL,
            lost_mrr=MONEY_TOTAL,
        )
        return TotalsTable(self.spark, self.path("totals"), schema, ["contract"])

    def set_up(self) -> None:
        snapshot_df = load(self.spark, self.data_dir, "subscribers")
        self.states.seed(snapshot_df)
        self._count(snapshot_df.withColumn("sign", F.lit(1)), _INITIAL_BATCH_ID)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_valid_change()).select(*self.states.columns.names)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Update the totals before the upsert: the deltas depend on the pre-batch states.
        with cached(batch_df):
            self._count(self.states.effect_of(batch_df), batch_id)
            self.states.upsert(batch_df)

    def result(self) -> DataFrame:
        churn_pct = percent("churned", "accounts").alias("churn_pct")
        return (
            self.totals.read()
            .filter(F.col("accounts") > 0)
            .select(
                "contract", "accounts", "churned", churn_pct, "retained_mrr", "lost_mrr"
            )
        )

    def _count(self, signed_states_df: DataFrame, batch_id: int) -> None:
        deltas_df = signed_states_df.filter(is_labelled()).select(
            "contract",
            F.col("sign").alias("accounts"),
            _signed_count(is_churned()).alias("churned"),
            _signed_charges(is_active()).alias("retained_mrr"),
            _signed_charges(is_churned()).alias("lost_mrr"),
        )
        self.totals.add(deltas_df, batch_id)


class DailyCancellations(StreamJob):
    """Counts changes and cancellations by event date, revising past days as late data arrives."""

    source = "subscriber_updates"

    @cached_property
    def counted(self) -> BatchTable:
        """Deduplicated changes, each stored under the batch in which it first arrived."""
        schema = build_schema(change_date=DATE, **_STATE_COLUMNS, late=BOOLEAN)
        return BatchTable(self.spark, self.path("counted"), schema)

    @cached_property
    def day_ends(self) -> KeyedTable:
        """The latest change per account and day."""
        schema = build_schema(change_date=DATE, **_STATE_COLUMNS)
        key = ["change_date", "customer_id"]
        location = self.path("day_ends")
        return KeyedTable(
            self.spark, location, schema, key, CHANGE_ORDER_COLUMNS, day="change_date"
        )

    @cached_property
    def days(self) -> TotalsTable:
        """Running totals for each change date."""
        schema = build_schema(
            change_date=DATE,
            updates=LONG,
            late_updates=LONG,
            accounts=LONG,
            cancelled=LONG,
            cancelled_mrr=MONEY_TOTAL,
        )
        return TotalsTable(self.spark, self.path("days"), schema, ["change_date"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        late_cutoff = F.col("changed_at") + F.make_dt_interval(
            hours=F.lit(LATE_AFTER_HOURS)
        )
        return stream_df.filter(is_valid_change()).select(
            F.col("changed_at").cast(DATE).alias("change_date"),
            *_STATE_COLUMNS,
            (F.col("arrived_at") > late_cutoff).alias("late"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.counted.append(
                self.counted.unseen(batch_df, "update_id", batch_id), batch_id
            )
        new_changes_df = self.counted.read_batch(batch_id)
        update_deltas_df = new_changes_df.select(
            "change_date",
            F.lit(1).alias("updates"),
            F.col("late").cast(LONG).alias("late_updates"),
        )
        account_deltas_df = self.day_ends.effect_of(new_changes_df).select(
            "change_date",
            F.col("sign").alias("accounts"),
            _signed_count(is_churned()).alias("cancelled"),
            _signed_charges(is_churned()).alias("cancelled_mrr"),
        )
        # Update the totals before the upsert: the deltas depend on the pre-batch end-of-day states.
        self.days.add(
            update_deltas_df.unionByName(account_deltas_df, allowMissingColumns=True),
            batch_id,
        )
        self.day_ends.upsert(new_changes_df)

    def result(self) -> DataFrame:
        return self.days.read()


def stream_contract_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed and return churn and revenue by contract."""
    return replay(ContractChurn, spark, data_dir)


def stream_daily_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed and return changes, cancellations and cancelled revenue per day."""
    return replay(DailyCancellations, spark, data_dir)
