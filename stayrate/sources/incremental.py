"""Crash-safe, incrementally loaded Parquet tables.

Each load is written to its own folder, and readers see only folders that Spark has committed.
A table supports one writer at a time.
"""

import json
import math
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayrate.functions.columns import ColumnOrName
from stayrate.operators.changes import latest_per_key
from stayrate.schema import INT, LONG, TEXT, build_schema
from stayrate.sources import storage
from stayrate.sources.tables import create_dataframe, read_parquet, write_parquet

NUM_KEY_BUCKETS = 4_096
NUM_ID_RANGES = 32

_BATCH = "batch-"
_FULL = "full-"
_MERGED = "merged-"
_CHANGES = "changes-"
_LOAD, _PART = "load_no", "part_no"
_FILE_LISTING_SCHEMA = build_schema(path=TEXT, length=LONG, modified=LONG)


@dataclass(frozen=True)
class BatchTable:
    """An append-only table with exactly-once writes per batch ID."""

    spark: SparkSession
    location: str
    columns: StructType

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch unless an earlier attempt has already committed it."""
        if not storage.is_committed(self.spark, self._folder(batch_id)):
            write_parquet(rows.to(self.columns), self._folder(batch_id))

    def unseen(self, rows: DataFrame, key: str, batch_id: int) -> DataFrame:
        """Deduplicate ``rows`` on the numeric ``key`` and drop IDs stored by earlier batches.

        The input's min and max ID are recorded under ``batch_id``, and later batches skip this one
        unless their IDs overlap that range. Only IDs returned here may be appended under ``batch_id``.
        """
        deduplicated = rows.dropDuplicates([key])
        min_id, max_id = rows.agg(F.min(key), F.max(key)).first()
        spans = self._id_spans(before=batch_id)
        if not storage.is_committed(self.spark, self._folder(batch_id)):
            new_spans = [] if min_id is None else [[batch_id, min_id, max_id]]
            storage.write_text(
                self.spark, self._spans_file(batch_id), json.dumps(spans + new_spans)
            )
        if not spans or min_id is None:
            return deduplicated
        # IDs increase over time, so the batch's ID ranges prune most of the history. Using several
        # ranges prevents a few late-arriving rows from forcing a scan of every batch since then.
        bucket = F.width_bucket(key, F.lit(min_id), F.lit(max_id), NUM_ID_RANGES)
        ranges = (
            rows.dropna(subset=key)
            .groupBy(bucket)
            .agg(F.min(key), F.max(key))
            .collect()
        )
        in_range = F.lit(False)
        overlapping_batches = set()
        for _, start, end in ranges:
            in_range |= F.col(key).between(start, end)
            overlapping_batches.update(
                batch for batch, low, high in spans if low <= end and start <= high
            )
        stored_ids = (
            self._read(sorted(overlapping_batches)).select(key).filter(in_range)
        )
        return deduplicated.join(stored_ids, key, "left_anti")

    def next_id(self) -> int:
        """Return the ID following the latest committed batch."""
        return max(self._batches(before=None), default=-1) + 1

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._read(self._batches(before=None))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self._read([batch_id])

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, or the latest with an ID below ``before``."""
        return self._read(self._last(before))

    def _last(self, before: int | None) -> list[int]:
        """Return the latest batch ID below ``before``, if any; consecutive IDs avoid a file listing."""
        if before is not None and storage.is_committed(
            self.spark, self._folder(before - 1)
        ):
            return [before - 1]
        return self._batches(before)[-1:]

    def _id_spans(self, before: int) -> list[list]:
        """Return ``[batch_id, min_id, max_id]`` for each earlier batch; unbounded if not recorded.

        A batch's spans file is written before its rows, so it is always complete once the batch
        is committed.
        """
        for last_batch in self._last(before):
            if storage.exists(self.spark, self._spans_file(last_batch)):
                return json.loads(
                    storage.read_text(self.spark, self._spans_file(last_batch))
                )
        return [[batch, -math.inf, math.inf] for batch in self._batches(before)]

    def _spans_file(self, batch_id: int) -> str:
        return storage.join_path(self.location, "_id_spans", f"{batch_id}.json")

    def _batches(self, before: int | None) -> list[int]:
        batch_ids = storage.list_committed_numbers(self.spark, self.location, _BATCH)
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def _folder(self, batch_id: int) -> str:
        return storage.join_path(self.location, f"{_BATCH}{batch_id}")

    def _read(self, batch_ids: list[int]) -> DataFrame:
        return read_parquet(self.spark, self.columns, *map(self._folder, batch_ids))


@dataclass(frozen=True)
class ProcessedFileTracker:
    """Tracks which Parquet files of a growing table have been processed."""

    spark: SparkSession
    location: str
    columns: StructType

    @contextmanager
    def new_rows(self, source: str) -> Iterator[DataFrame]:
        """Yield the rows of new and modified files, and mark the files as processed on success."""
        file_log = BatchTable(self.spark, self.location, _FILE_LISTING_SCHEMA)
        new_files = (
            storage.list_files(self.spark, source).subtract(file_log.read()).collect()
        )
        escaped_paths = (
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path) for file in new_files
        )
        yield read_parquet(self.spark, self.columns, *escaped_paths)
        if new_files:
            file_log.append(
                create_dataframe(self.spark, _FILE_LISTING_SCHEMA, new_files),
                file_log.next_id(),
            )


@dataclass(frozen=True)
class TotalsTable:
    """Running totals per key, updated exactly once per batch ID."""

    spark: SparkSession
    location: str
    columns: StructType
    key: Sequence[str]

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Add a batch of deltas to the totals. Deltas may be negative or omit amount columns."""
        versions = self._versions()
        sums = [
            F.coalesce(F.sum(field.name), F.lit(0))
            .cast(field.dataType)
            .alias(field.name)
            for field in self.columns
            if field.name not in self.key
        ]
        combined = versions.read_last(before=batch_id).unionByName(
            deltas, allowMissingColumns=True
        )
        versions.append(combined.groupBy(*self.key).agg(*sums), batch_id)

    def read(self) -> DataFrame:
        """Read the totals as of the latest batch."""
        return self._versions().read_last()

    def _versions(self) -> BatchTable:
        return BatchTable(self.spark, self.location, self.columns)


@dataclass(frozen=True)
class KeyedTable:
    """A table that keeps one row per key: the highest by ``order``, with ties going to the latest load.

    Taking the maximum is idempotent and independent of arrival order, so loads can be replayed.

    A table under ``rewrite_bytes`` is rewritten on every load (copy-on-write). For a larger table,
    each load is written as a delta (merge-on-read). Once ``max_pending`` deltas accumulate, they
    are compacted into one. They are compacted into the base table only when they reach a quarter
    of its size, which keeps the rewrite cost proportional to the incoming data.

    Rows are clustered by partition number: their ``day`` if the key includes one, otherwise a hash
    bucket of the key. Looking up a batch's keys reads only the matching partitions.
    """

    spark: SparkSession
    location: str
    columns: StructType
    key: Sequence[str]
    order: Sequence[ColumnOrName]
    rewrite_bytes: int = 8 * 1024**2
    max_pending: int = 16
    day: str | None = None

    def upsert(self, rows: DataFrame) -> None:
        """Merge rows into the table. The input may contain duplicate keys."""
        folders, last_load = self._current()
        incoming = self._as_load(rows, last_load + 1)
        sizes = [storage.size_in_bytes(self.spark, folder) for folder in folders]
        needs_compaction = len(folders) > self.max_pending
        if sum(sizes) <= self.rewrite_bytes or (
            needs_compaction and 4 * sum(sizes[1:]) >= sizes[0]
        ):
            incoming = self._scan(folders).unionByName(incoming)
            prefix = _FULL
        elif needs_compaction:
            incoming = self._scan(folders[1:]).unionByName(incoming)
            prefix = _MERGED
        else:
            prefix = _CHANGES
        self._write(self._winners(incoming), prefix, last_load + 1)

    def seed(self, rows: DataFrame) -> None:
        """Initialize the table from rows with unique keys, unless it is already initialized.

        Missing columns are filled with nulls, which ranks these rows below any later version.
        """
        if not self._current()[0]:
            padded = read_parquet(self.spark, self.columns).unionByName(rows, True)
            self._write(self._as_load(padded, 0), _FULL, 0)

    def read(self) -> DataFrame:
        """Return the current row for every key."""
        folders, _ = self._current()
        rows = self._scan(folders)
        return (self._winners(rows) if len(folders) > 1 else rows).drop(_LOAD)

    def look_up(self, rows: DataFrame) -> DataFrame:
        """Return the current row for each key in ``rows``."""
        return self._winners(self._touched(self._current()[0], rows)).drop(_LOAD)

    def effect_of(self, rows: DataFrame) -> DataFrame:
        """Return the changelog that ``upsert(rows)`` would produce, without applying it.

        For each affected key, the existing row (if any) has ``sign`` -1 and the resulting row has
        +1, so totals can be updated incrementally without re-aggregating the whole table.
        """
        folders, last_load = self._current()
        incoming = self._as_load(rows, last_load + 1)
        existing = self._touched(folders, incoming)
        row = F.struct(*self.columns.names)
        sort_key = F.struct(*self.order, _LOAD)
        before = F.max_by(row, F.when(F.col(_LOAD) <= last_load, sort_key))
        return (
            existing.unionByName(incoming)
            .groupBy(*self.key)
            .agg(before.alias("before"), F.max_by(row, sort_key).alias("after"))
            .select(
                F.stack(F.lit(2), F.lit(-1), "before", F.lit(1), "after").alias(
                    "sign", "row"
                )
            )
            .filter(F.col("row").isNotNull())
            .select("row.*", "sign")
        )

    def superseded(self) -> list[str]:
        """List folders that new readers no longer need, so storage cleanup can expire them."""
        active_folders, _ = self._current()
        folders = (
            self._folder(prefix, number)
            for prefix in (_FULL, _MERGED, _CHANGES)
            for number in self._loads(prefix)
        )
        return [folder for folder in folders if folder not in active_folders]

    def _current(self) -> tuple[list[str], int]:
        """Return the table's active folders and its latest load number."""
        folders, last_load = [], -1
        for prefix in (_FULL, _MERGED, _CHANGES):
            newer_loads = [
                number for number in self._loads(prefix) if number > last_load
            ]
            for last_load in newer_loads if prefix == _CHANGES else newer_loads[-1:]:
                folders.append(self._folder(prefix, last_load))
        return folders, max(last_load, 0)

    def _loads(self, prefix: str) -> list[int]:
        return storage.list_committed_numbers(self.spark, self.location, prefix)

    def _folder(self, prefix: str, number: int) -> str:
        return storage.join_path(self.location, f"{prefix}{number}")

    def _as_load(self, rows: DataFrame, number: int) -> DataFrame:
        return rows.to(self.columns).withColumn(_LOAD, F.lit(number).cast(LONG))

    def _part(self) -> Column:
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(NUM_KEY_BUCKETS)).cast(INT)
        return (F.unix_date(self.day) if self.day else bucket).alias(_PART)

    def _write(self, rows: DataFrame, prefix: str, number: int) -> None:
        rebalanced = rows.select("*", self._part()).hint("rebalance", _PART)
        write_parquet(
            rebalanced.sortWithinPartitions(_PART), self._folder(prefix, number)
        )

    def _scan(self, folders: list[str], predicate: str = "true") -> DataFrame:
        file_schema = StructType(
            [*self.columns, *build_schema(**{_LOAD: LONG, _PART: INT})]
        )
        return (
            read_parquet(self.spark, file_schema, *folders)
            .filter(predicate)
            .drop(_PART)
        )

    def _touched(self, folders: list[str], rows: DataFrame) -> DataFrame:
        """Return all stored versions of the keys in ``rows``.

        The partition list collected to the driver is bounded by the number of buckets or days.
        """
        keys = rows.select(*self.key)
        partitions = keys.agg(F.collect_set(self._part())).first()[0]
        partition_filter = (
            f"{_PART} IN ({', '.join(map(str, partitions))})" if partitions else "false"
        )
        return self._scan(folders, partition_filter).join(
            keys.distinct(), list(self.key), "left_semi"
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.key, [*self.order, _LOAD])
