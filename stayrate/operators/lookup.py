"""Lookup joins that attach per-group values to rows with a heavily skewed join key."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrate.sources.storage import materialize

MAX_ROWS = 10_000
MAX_ROW_BYTES = 8_192
NUM_SALT_BUCKETS = 4_096

_KEY, _SALT = "_lookup_key", "_salt"


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one row per value of ``key``, including null.

    Two thirds of all accounts may share a contract, so a window or a plain join on that key is
    heavily skewed. Free-text keys also make the table's size unbounded, so it is checked: a small
    table is broadcast, and a large one is joined on a salted key.
    """

    table: DataFrame
    key: str
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame, key: str, max_rows: int = MAX_ROWS) -> "Lookup":
        """Materialize the table and check whether it is small enough to broadcast."""
        # The probe collects at most max_rows + 1 rows and nulls out oversized ones, so its size
        # is always bounded. If neither limit is exceeded, it contains the whole table.
        row = F.struct(*table.columns)
        bounded_row = F.when(F.octet_length(F.to_json(row)) <= MAX_ROW_BYTES, row)
        probe = table.select(bounded_row.alias("row")).limit(max_rows + 1).toArrow()
        if probe.num_rows > max_rows or probe["row"].null_count:
            return cls(materialize(table), key, is_small=False)
        return cls(
            table.sparkSession.createDataFrame(probe).select("row.*"),
            key,
            is_small=True,
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join the table's non-key columns onto ``df``, with nulls for unmatched keys."""
        table = self.table.withColumnRenamed(self.key, _KEY)
        if self.is_small:
            return df.join(F.broadcast(table), self._same_key(), "left").drop(_KEY)

        salted = df.withColumn(
            _SALT, F.pmod(F.xxhash64(*df.columns), F.lit(NUM_SALT_BUCKETS))
        )
        # Replicate each lookup row only for the salts that its key uses: one for a rare key, all
        # for a hot key.
        replicated = (
            salted.select(self.key, F.col(_SALT).alias("_copy"))
            .distinct()
            .join(table, self._same_key())
            .drop(self.key)
        )
        join_condition = self._same_key() & (F.col(_SALT) == F.col("_copy"))
        return salted.join(replicated, join_condition, "left").drop(
            _KEY, _SALT, "_copy"
        )

    def _same_key(self) -> Column:
        return F.col(self.key).eqNullSafe(F.col(_KEY))
