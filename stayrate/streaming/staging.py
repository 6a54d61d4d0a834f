"""Streaming jobs that stage account CSV lines and price index responses."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrate.functions.measures import mrr
from stayrate.operators import price_index
from stayrate.schema import (
    DATE,
    INDEX_LEVEL,
    INT,
    LONG,
    MONEY_TOTAL,
    SUBSCRIBERS,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from stayrate.sources import account_csv, index_json
from stayrate.sources.incremental import BatchTable, KeyedTable, TotalsTable
from stayrate.sources.storage import cached
from stayrate.streaming.job import StreamJob, replay


class CsvIngest(StreamJob):
    """Stages valid account lines, quarantines rejected lines and tracks totals per file."""

    source = "subscriber_csv"

    @cached_property
    def staged(self) -> BatchTable:
        """Typed account records parsed from the accepted lines."""
        return BatchTable(self.spark, self.path("accounts"), SUBSCRIBERS)

    @cached_property
    def quarantine(self) -> BatchTable:
        """Rejected lines with their rejection reasons."""
        return BatchTable(
            self.spark, self.path("rejected_lines"), account_csv.REJECTED_LINES
        )

    @cached_property
    def ledger(self) -> TotalsTable:
        """Line counts by status and staged revenue for each file."""
        schema = build_schema(
            file_name=TEXT,
            skipped=LONG,
            rejected=LONG,
            staged=LONG,
            staged_mrr=MONEY_TOTAL,
        )
        return TotalsTable(self.spark, self.path("ledger"), schema, ["file_name"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return account_csv.check_lines(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        status = F.col("status")
        status_counts = [
            F.count_if(status == name).alias(name) for name in account_csv.STATUSES
        ]
        staged_mrr = mrr(status == account_csv.STAGED).alias("staged_mrr")
        with cached(batch_df):
            self.staged.append(account_csv.accepted(batch_df), batch_id)
            self.quarantine.append(account_csv.rejected(batch_df), batch_id)
            self.ledger.add(
                batch_df.groupBy("file_name").agg(*status_counts, staged_mrr), batch_id
            )

    def result(self) -> DataFrame:
        return self.ledger.read()


class IndexRefresh(StreamJob):
    """Upserts the latest index value per series and month, and records failed requests."""

    source = "index_responses"

    @cached_property
    def values(self) -> KeyedTable:
        """The latest index values, each with a reference to its source response."""
        schema = build_schema(
            series_id=TEXT,
            observation_date=DATE,
            cpi_value=INDEX_LEVEL,
            fetch_id=LONG,
            fetched_at=TIMESTAMP,
            element_no=INT,
        )
        key = ["series_id", "observation_date"]
        return KeyedTable(
            self.spark, self.path("values"), schema, key, price_index.REVISION_ORDER
        )

    @cached_property
    def failures(self) -> BatchTable:
        """Failed requests with their response status."""
        return BatchTable(
            self.spark, self.path("failed_responses"), index_json.FAILURES
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return index_json.parse_responses(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.values.upsert(price_index.filter_valid_observations(batch_df))
            self.failures.append(index_json.failures(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.values.read().drop("fetched_at", "element_no")


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all CSV lines and return the skipped, rejected and staged totals per file."""
    return replay(CsvIngest, spark, data_dir)


def stream_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all index responses and return the latest value per series and month."""
    return replay(IndexRefresh, spark, data_dir)
