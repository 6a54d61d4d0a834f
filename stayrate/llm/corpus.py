"""Corpus table schemas and helpers shared across operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrate.sources.storage import new_run_folder
from stayrate.sources.tables import stored, get_table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality long, toxic long",
}
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
DOCUMENT_KEY = ["doc_id", "version"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table using its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced so that Python can decode it."""
    return F.make_valid_utf8(text_or_empty())


def text_hash() -> Column:
    """Return a hash of the text, used to distinguish different texts with the same id."""
    return F.xxhash64(text_or_empty())


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``version`` and ``text`` from rows with a non-null id."""
    return docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        text_hash().alias("version"),
        text_or_empty().alias("text"),
    )


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame as Parquet to the shared scratch directory and read it back.

    The table survives executor loss and gives the planner accurate size statistics. Joins against
    it have a plain shuffle on both sides, which lets adaptive query execution split skewed keys.
    Upstream shuffle files are cleaned up immediately instead of at a later garbage collection.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return stored(df, new_run_folder(spark, name))
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def is_sample_candidate(row_hash: Column, row_count: Column, limit: int) -> Column:
    """Return a predicate that keeps about ``2 * limit`` rows with the lowest 64-bit hashes."""
    return (row_hash / 2.0**64 + 0.5) * row_count <= 2 * limit + 32


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by row hash, so the result is the same on any cluster."""
    row_hash = F.xxhash64(*df.columns)
    return (
        df.filter(is_sample_candidate(row_hash, F.lit(df.count()), limit))
        .orderBy(row_hash)
        .limit(limit)
    )
