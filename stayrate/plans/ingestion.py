"""Ingest raw account files, price index API responses and the change feed."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayrate import schema
from stayrate.operators import changes, price_index, profiling
from stayrate.sources import account_csv, catalog, index_json
from stayrate.sources.csv_files import read_csv, write_csv
from stayrate.sources.database import Database
from stayrate.sources.incremental import ProcessedFileTracker, KeyedTable
from stayrate.sources.storage import join_path, exists, materialize, new_run_folder
from stayrate.sources.tables import (
    STAGED_ACCOUNTS_PATH,
    create_dataframe,
    load,
    get_table_path,
    write_parquet,
)

STAGING_NAMESPACE = "subscriber_staging"

_log = logging.getLogger(__name__)


def land_index(
    responses: DataFrame,
    csv_location: str,
    failures_location: str,
    series_id: str = index_json.HEADLINE_SERIES,
) -> bool:
    """Write the latest usable response for a series as a CSV of ``observation_date, cpi_value``.

    Failed requests are written with their status to ``failures_location``. If no response is
    usable, returns False and leaves any existing CSV unchanged.
    """
    series_responses = responses.filter(F.col("series_id") == series_id)
    outcomes = materialize(
        index_json.parse_responses(series_responses).drop("observations")
    )
    write_parquet(index_json.failures(outcomes), failures_location)

    is_usable = F.col("outcome") == index_json.USABLE
    latest_fetch_id, failure_count = outcomes.agg(
        F.max(F.when(is_usable, F.struct("fetched_at", "fetch_id")))["fetch_id"],
        F.count_if(~is_usable),
    ).first()
    if failure_count:
        _log.warning(
            "%d requests for %s failed; see %s",
            failure_count,
            series_id,
            failures_location,
        )
    if latest_fetch_id is None:
        _log.warning(
            "no usable response for %s; %s is unchanged", series_id, csv_location
        )
        return False

    latest_response = index_json.parse_responses(
        series_responses.filter(F.col("fetch_id") == latest_fetch_id)
    )
    observations = index_json.flatten(latest_response).filter(
        F.isnotnull("observation_date")
    )
    deduplicated = changes.latest_per_key(
        observations, ["observation_date"], ["element_no"]
    )
    write_csv(deduplicated.select(*schema.PRICE_INDEX.names), csv_location)
    return True


def stage(
    lines: DataFrame, index_csv: str, namespace: str, location: str
) -> dict[str, str]:
    """Overwrite the namespace's ``accounts``, ``rejected_lines`` and ``price_index`` tables.

    Lines are parsed once and written partitioned by status. Returns the path of each table.
    ``location`` can then be used as an input data directory.
    """
    spark = lines.sparkSession
    status = F.col("status")
    tables = {
        "accounts": (schema.SUBSCRIBERS, join_path(location, STAGED_ACCOUNTS_PATH)),
        "rejected_lines": (
            account_csv.REJECTED_LINES,
            join_path(location, "lines", "status=rejected"),
        ),
        "price_index": (schema.PRICE_INDEX, get_table_path(location, "price_index")),
    }
    write_parquet(
        read_csv(spark, schema.PRICE_INDEX, index_csv), tables["price_index"][1]
    )
    validated_lines = account_csv.check_lines(lines).filter(
        status != account_csv.SKIPPED
    )
    rejected_text = F.when(status == account_csv.REJECTED, F.col("line_text"))
    validated_lines = validated_lines.withColumn("line_text", rejected_text)
    write_parquet(validated_lines, join_path(location, "lines"), partition_by="status")

    catalog.create_namespace(spark, namespace, location)
    for name, (table_schema, path) in tables.items():
        if not exists(spark, path):
            write_parquet(create_dataframe(spark, table_schema), path)
        catalog.register_table(spark, f"{namespace}.{name}", table_schema, path)
    return {name: path for name, (_, path) in tables.items()}


def get_index_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the headline index table, keyed by month, with source response lineage columns."""
    lineage_schema = schema.build_schema(
        fetched_at=schema.TIMESTAMP, fetch_id=schema.LONG, element_no=schema.INT
    )
    table_schema = StructType([*schema.PRICE_INDEX, *lineage_schema])
    return KeyedTable(
        spark, location, table_schema, ["observation_date"], price_index.REVISION_ORDER
    )


def merge_index(
    table: KeyedTable, responses: DataFrame, series_id: str = index_json.HEADLINE_SERIES
) -> None:
    """Upsert new and revised observations for a series, then validate that months are unique."""
    parsed = index_json.parse_responses(
        responses.filter(F.col("series_id") == series_id)
    )
    table.upsert(price_index.filter_valid_observations(parsed))
    price_index.require_unique_months(table.read())


class AccountStore:
    """Account snapshot maintained by upserts from the change feed."""

    def __init__(self, spark: SparkSession, location: str):
        table_schema = schema.SUBSCRIBER_UPDATES
        self.accounts = KeyedTable(
            spark,
            join_path(location, "accounts"),
            table_schema,
            ["customer_id"],
            changes.CHANGE_ORDER_COLUMNS,
        )
        self.quarantine = KeyedTable(
            spark,
            join_path(location, "quarantine"),
            table_schema,
            ["update_id"],
            order=[],
        )

    def catch_up(self, updates: DataFrame, loads: int) -> None:
        """Upsert changes in ``loads`` equal arrival-time windows and quarantine invalid ones.

        This is idempotent, so previously applied changes can safely be replayed.
        """
        first_arrival, last_arrival = updates.agg(
            F.min("arrived_at"), F.max("arrived_at")
        ).first()
        if first_arrival is None:
            return
        self.quarantine.upsert(updates.filter(~changes.is_valid_change()))
        interval = (last_arrival - first_arrival) / loads + dt.timedelta(seconds=1)
        for start in (first_arrival + i * interval for i in range(loads)):
            in_window = ~changes.arrived_before(start) & changes.arrived_before(
                start + interval
            )
            self.accounts.upsert(updates.filter(in_window & changes.is_valid_change()))

    def read(self) -> DataFrame:
        """Return all accounts, each with the ``update_id`` of its last applied change."""
        return self.accounts.read().select(*schema.SUBSCRIBERS.names, "update_id")


def merge_updates(
    spark: SparkSession, data_dir: str, location: str, loads: int
) -> DataFrame:
    """Merge unprocessed change feed files into an account store seeded from the snapshot."""
    store = AccountStore(spark, location)
    store.accounts.seed(load(spark, data_dir, "subscribers"))
    file_tracker = ProcessedFileTracker(
        spark, join_path(location, "merged_files"), schema.SUBSCRIBER_UPDATES
    )
    with file_tracker.new_rows(
        get_table_path(data_dir, "subscriber_updates")
    ) as updates:
        store.catch_up(updates, loads)
    return store.read()


def land_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest usable headline index response to CSV and read it back."""
    run_dir = new_run_folder(spark, "landed-index")
    csv_location = join_path(run_dir, "price_index")
    responses = load(spark, data_dir, "index_responses")
    if land_index(responses, csv_location, join_path(run_dir, "failed_responses")):
        return read_csv(spark, schema.PRICE_INDEX, csv_location)
    return create_dataframe(spark, schema.PRICE_INDEX)


def stage_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw account lines and the price index CSV, and return the staged accounts."""
    run_dir = new_run_folder(spark, "staging")
    index_csv = join_path(run_dir, "landed", "price_index")
    write_csv(load(spark, data_dir, "price_index"), index_csv)
    lines = load(spark, data_dir, "subscriber_csv")
    stage(lines, index_csv, STAGING_NAMESPACE, join_path(run_dir, "staged"))
    return spark.table(f"{STAGING_NAMESPACE}.accounts")


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw CSV lines that fail validation, with the reason, for correction upstream."""
    return account_csv.rejected(
        account_csv.check_lines(load(spark, data_dir, "subscriber_csv"))
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each field in each raw CSV file from all of its lines."""
    lines = load(spark, data_dir, "subscriber_csv")
    return profiling.infer_field_types(account_csv.field_values(lines))


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw file's header to snake_case and check it against the staging schema."""
    headers = account_csv.header_fields(load(spark, data_dir, "subscriber_csv"))
    return profiling.check_headers(headers, schema.SUBSCRIBERS.names)


def flatten_index_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode well-formed responses into typed observations with their array positions."""
    parsed = index_json.parse_responses(load(spark, data_dir, "index_responses"))
    return index_json.flatten(parsed).select(
        "fetch_id", "element_no", "series_id", "observation_date", "cpi_value"
    )


def index_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by series, outcome and HTTP status."""
    parsed = index_json.parse_responses(load(spark, data_dir, "index_responses"))
    return price_index.audit_responses(parsed)


def price_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all responses into a copy of the price index and compare it with the original."""
    staged_index = load(spark, data_dir, "price_index")
    table = get_index_table(spark, new_run_folder(spark, "price-index"))
    table.seed(staged_index)
    merge_index(table, load(spark, data_dir, "index_responses"))
    return price_index.compare_releases(table.read(), staged_index)


def subscriber_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full change feed into a copy of the snapshot in two batches and return it."""
    return merge_updates(spark, data_dir, new_run_folder(spark, "accounts"), loads=2)


def populate_database(spark: SparkSession, data_dir: str, database: Database) -> None:
    """Replace the database's ``subscribers`` and ``price_index`` tables."""
    for table, key in (
        ("subscribers", "customer_id"),
        ("price_index", "observation_date"),
    ):
        database.replace_table(load(spark, data_dir, table), table, key)


def database_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accounts and price index into a relational database and read the accounts back."""
    database = Database.from_environment(spark)
    populate_database(spark, data_dir, database)
    return database.query(spark, "SELECT * FROM subscribers")
