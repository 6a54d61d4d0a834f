"""Read and write Parquet tables with explicit schemas."""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayrate import schema
from stayrate.concurrency import side_by_side
from stayrate.sources.storage import join_path, exists, require_safe_overwrite

TABLE_SCHEMAS = {
    "subscribers": schema.SUBSCRIBERS,
    "subscriber_updates": schema.SUBSCRIBER_UPDATES,
    "subscriber_csv": schema.CSV_LINES,
    "index_responses": schema.INDEX_RESPONSES,
    "price_index": schema.PRICE_INDEX,
    "risk_scores": schema.RISK_SCORES,
    "cv_scores": schema.CV_SCORES,
    "subscriber_history": schema.SUBSCRIBER_HISTORY,
}
# Partition containing the staged accounts, relative to the staging directory.
STAGED_ACCOUNTS_PATH = "lines/status=staged"


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which is a Parquet file or directory."""
    return join_path(data_dir, f"{name}.parquet")


def resolve_table_source(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's read path, falling back to the staged accounts for ``subscribers``."""
    location = get_table_path(data_dir, name)
    staged_path = join_path(data_dir, STAGED_ACCOUNTS_PATH)
    if (
        name == "subscribers"
        and not exists(spark, location)
        and exists(spark, staged_path)
    ):
        return staged_path
    return location


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one of the input tables in ``TABLE_SCHEMAS``."""
    return read_parquet(
        spark, TABLE_SCHEMAS[name], resolve_table_source(spark, data_dir, name)
    )


def read_parquet(
    spark: SparkSession, table_schema: StructType, *locations: str
) -> DataFrame:
    """Read Parquet from the given locations, or return an empty DataFrame if none are given."""
    if not locations:
        return create_dataframe(spark, table_schema)
    return spark.read.schema(table_schema).parquet(*locations)


def write_parquet(frame: DataFrame, location: str, partition_by: str = "") -> None:
    """Overwrite the table at a location and write its commit marker."""
    require_safe_overwrite(frame.sparkSession, location, partition_by)
    writer = frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    writer.parquet(location, mode="overwrite", partitionBy=partition_by or None)


def write_tables(
    spark: SparkSession, directory: str, **builders: Callable[[], DataFrame]
) -> None:
    """Build independent tables concurrently, overwriting ``<directory>/<name>`` for each."""
    side_by_side(
        spark,
        lambda name: write_parquet(builders[name](), join_path(directory, name)),
        builders,
    )


def stored(frame: DataFrame, location: str) -> DataFrame:
    """Overwrite the table at a location and read it back."""
    write_parquet(frame, location)
    return read_parquet(frame.sparkSession, frame.schema, location)


def create_dataframe(
    spark: SparkSession, table_schema: StructType, rows: Iterable[tuple] = ()
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so no Python workers are needed."""
    records = [dict(zip(table_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(table_schema)), table_schema
    )
