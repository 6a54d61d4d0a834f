"""Publish the feature view as a persistent catalog view that any session can query by name."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayrate.functions.parsing import NUMBER_PATTERN
from stayrate.operators import lookup
from stayrate.operators.features import DEFAULT_ANCHOR, SnapshotAnchor
from stayrate.plans import ingestion
from stayrate.plans.features import FEATURE_VIEW
from stayrate.schema import FEATURES, PRICE_INDEX, SUBSCRIBERS, TEXT, build_schema
from stayrate.sources import catalog
from stayrate.sources.storage import join_path, new_run_folder
from stayrate.sources.tables import load, read_parquet, write_parquet

SHARED_NAMESPACE = "subscriber_shared"

# A view cannot check the size of its base tables, which may change at any time. It therefore
# broadcasts the means for a fixed number of the most frequent contracts and uses a window function
# for the rest, which are too rare to cause partition skew.
_FEATURE_VIEW_SQL = """
WITH common AS (
    SELECT contract, double(sum(monthly_charges)) / nullif(count(monthly_charges), 0) AS mean_bill
    FROM {accounts} WHERE coalesce(octet_length(contract), 0) <= {max_contract_bytes}
    GROUP BY contract ORDER BY count(*) DESC, contract LIMIT {max_contracts}
), with_means AS (
    SELECT /*+ BROADCAST(common) */ a.*, mean_bill
    FROM {accounts} a JOIN common ON a.contract <=> common.contract
    UNION ALL
    SELECT /*+ BROADCAST(common) */ a.*,
           double(sum(monthly_charges) OVER peers) / nullif(count(monthly_charges) OVER peers, 0)
    FROM {accounts} a LEFT ANTI JOIN common ON a.contract <=> common.contract
    WINDOW peers AS (PARTITION BY a.contract)
), months AS (
    SELECT 12 * ({year} - year(observation_date)) + {month} - month(observation_date) AS tenure,
           if(count(*) > 1, raise_error('the price index repeats a month'), min(cpi_value))
               AS cpi_at_signup
    FROM {index} WHERE day(observation_date) = 1 AND year(observation_date) BETWEEN 1 AND 9999
    GROUP BY ALL
), derived AS (
    SELECT /*+ BROADCAST(months) */ * EXCEPT (total_charges),
           CASE WHEN coalesce(trim(total_charges), '') = '' THEN 0
                WHEN NOT trim(total_charges) RLIKE r'{number}' THEN NULL
                WHEN abs(try_cast(total_charges AS DOUBLE)) < 1e-39 THEN 0
                WHEN abs(try_cast(total_charges AS DOUBLE)) < 1e39
                THEN try_cast(trim(total_charges) AS DECIMAL(12,2)) END AS total_charges,
           mean_bill AS avg_contract_monthly,
           double(monthly_charges) - mean_bill AS charge_diff_from_avg,
           cast({index_level:f} - cpi_at_signup AS DECIMAL(10,3)) AS inflation_point_increase
    FROM with_means LEFT JOIN months USING (tenure)
)
SELECT {columns} FROM derived
"""


@dataclass(frozen=True)
class SharedFeatures:
    """A handle to the shared feature view and its two base tables in the catalog."""

    namespace: str = SHARED_NAMESPACE
    view: str = FEATURE_VIEW

    def publish(
        self,
        accounts: DataFrame,
        price_index: DataFrame,
        location: str,
        anchor: SnapshotAnchor = DEFAULT_ANCHOR,
    ) -> None:
        """Create or replace the base tables under ``location`` and the non-materialized view."""
        spark = accounts.sparkSession
        catalog.create_namespace(spark, catalog.quoted(self.namespace), location)
        for table, df in {"subscribers": accounts, "price_index": price_index}.items():
            catalog.replace_table(df, self._name(table), join_path(location, table))
        query = _FEATURE_VIEW_SQL.format(
            accounts=self._name("subscribers"),
            index=self._name("price_index"),
            max_contracts=lookup.MAX_ROWS,
            max_contract_bytes=lookup.MAX_ROW_BYTES,
            year=anchor.month.year,
            month=anchor.month.month,
            index_level=anchor.index_level,
            number=NUMBER_PATTERN,
            columns=", ".join(FEATURES.names),
        )
        spark.sql(f"CREATE OR REPLACE VIEW {self._name(self.view)} AS {query}")

    def replace_rows(self, accounts: DataFrame, price_index: DataFrame) -> None:
        """Overwrite the base tables. The view reflects the new data without being republished."""
        accounts.to(SUBSCRIBERS).write.insertInto(
            self._name("subscribers"), overwrite=True
        )
        price_index.to(PRICE_INDEX).write.insertInto(
            self._name("price_index"), overwrite=True
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Refresh the base tables and read the view from any session that shares the catalog."""
        for table in ("subscribers", "price_index"):
            spark.catalog.refreshTable(self._name(table))
        return spark.table(self._name(self.view))

    def _name(self, table: str) -> str:
        return catalog.quoted(self.namespace, table)


def shared_feature_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the persistent feature view from a second session, before and after the updates."""
    shared = SharedFeatures()
    folder = new_run_folder(spark, "shared-features")
    reader_session = spark.newSession()

    def write_snapshot(label: str) -> str:
        df = shared.read(reader_session).select(F.lit(label).alias("reading"), "*")
        write_parquet(df, join_path(folder, label))
        return join_path(folder, label)

    accounts = load(spark, data_dir, "subscribers")
    price_index = load(spark, data_dir, "price_index")
    shared.publish(accounts, price_index, join_path(folder, "tables"))
    before_path = write_snapshot("before")
    shared.replace_rows(
        ingestion.subscriber_upsert(spark, data_dir),
        ingestion.price_index_upsert(spark, data_dir),
    )
    output_schema = StructType([*build_schema(reading=TEXT), *FEATURES])
    return read_parquet(spark, output_schema, before_path, write_snapshot("after"))
