"""Incrementally maintained token totals by source, language and tokenizer version.

Totals are additive, so each change is a document with a sign: +1 for an insert and -1 for a delete.
An update retracts the old row and inserts the new one. The cost of a batch depends only on its own
rows, not on the size of the corpus.
"""

import json
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayrate.llm.corpus import valid_utf8_text
from stayrate.llm.tasks import make_text_udf
from stayrate.llm.tokenizing import Tokenizer
from stayrate.sources import storage
from stayrate.sources.tables import read_parquet, write_parquet

GROUP_COLUMNS = ["source", "lang", "tokenizer_version"]
MEASURE_COLUMNS = ["n_documents", "n_tokens", "n_bytes"]

_BATCH = "batch-"
_SNAPSHOT = "snapshot-"
_FOLDED = "batches.json"
_TOTALS_SCHEMA = ", ".join(
    [f"{name} string" for name in GROUP_COLUMNS]
    + [f"{name} long" for name in MEASURE_COLUMNS]
)


def _to_signed_changes(docs: DataFrame, sign: int) -> DataFrame:
    group_columns = [F.col(name).cast("string") for name in ("source", "lang")]
    return docs.select(
        F.lit(sign).alias("sign"), *group_columns, valid_utf8_text().alias("text")
    )


def insert_changes(docs: DataFrame) -> DataFrame:
    """Return change records that insert ``docs``."""
    return _to_signed_changes(docs, 1)


def delete_changes(docs: DataFrame) -> DataFrame:
    """Return change records that delete ``docs``, which must match the versions last counted."""
    return _to_signed_changes(docs, -1)


def update_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return change records replacing ``before`` with ``after``. Source and language may change."""
    return delete_changes(before).union(insert_changes(after))


def compute_deltas(changes: DataFrame, tokenizers: list[Tokenizer]) -> DataFrame:
    """Compute the net change in each of ``MEASURE_COLUMNS``, grouped by ``GROUP_COLUMNS``."""
    tokenizers_by_version = {tokenizer.version: tokenizer for tokenizer in tokenizers}
    count_fn = partial(_count_tokens, tokenizers=list(tokenizers_by_version.values()))
    doc_counts = changes.select(
        "sign",
        "source",
        "lang",
        F.lit(1).alias("n_documents"),
        F.octet_length("text").alias("n_bytes"),
        make_text_udf(changes.sparkSession, count_fn, "tokens array<long>")(
            "text"
        ).alias("counts"),
    )
    exploded_counts = F.explode(
        F.map_from_arrays(F.lit(list(tokenizers_by_version)), "counts.tokens")
    )
    return (
        doc_counts.select("*", exploded_counts.alias("tokenizer_version", "n_tokens"))
        .groupBy(*GROUP_COLUMNS)
        .agg(
            *[
                F.sum(F.col("sign") * F.col(name)).alias(name)
                for name in MEASURE_COLUMNS
            ]
        )
    )


def _count_tokens(texts: pa.Array, tokenizers: list[Tokenizer]) -> list[list]:
    lengths = [map(len, tokenizer.encode(texts)) for tokenizer in tokenizers]
    return [list(zip(*lengths))]


@dataclass(frozen=True)
class TokenRollup:
    """Persistent token totals. Supports one writer at a time.

    Each batch's net change is stored as a small separate table that becomes visible once fully
    written. Commits are therefore atomic and idempotent: batches may arrive in any order, partial
    writes are ignored, and replayed batches are skipped. ``commit`` can be passed to Structured
    Streaming's ``foreachBatch``. Every ``max_pending`` batches are compacted into a snapshot, which
    bounds the number of tables a read opens.

    Null text counts as an empty document, and long texts are not truncated. A null source or
    language forms its own group. Ids are ignored, so duplicate rows are each counted.
    """

    spark: SparkSession
    location: str
    tokenizers: list[Tokenizer]
    max_pending: int = 32

    def batches(self) -> list[int]:
        """Return the ids of the committed batches."""
        return storage.list_committed_numbers(self.spark, self.location, _BATCH)

    def commit(self, changes: DataFrame, batch_id: int) -> bool:
        """Apply a batch unless its id is already committed. Return whether it was applied."""
        return self.adjust(compute_deltas(changes, self.tokenizers), batch_id)

    def adjust(self, deltas: DataFrame, batch_id: int) -> bool:
        """Like ``commit``, but with precomputed deltas for texts that are no longer available.

        ``deltas`` contains ``GROUP_COLUMNS`` and the amount to add to each of ``MEASURE_COLUMNS``.
        Null amounts are treated as zero.
        """
        if storage.is_committed(self.spark, self._folder(_BATCH, batch_id)):
            return False
        write_parquet(_sum_by_group(deltas), self._folder(_BATCH, batch_id))
        batch_ids = self.batches()
        if len(self._tables(batch_ids)) > self.max_pending:
            self._fold(batch_ids)
        return True

    def totals(self, through: int | None = None) -> DataFrame:
        """Return totals for all batches, or up to id ``through``. All-zero groups are omitted."""
        return self._sum_of(
            [n for n in self.batches() if through is None or n <= through]
        )

    def _sum_of(self, batch_ids: list[int]) -> DataFrame:
        schema = StructType.fromDDL(_TOTALS_SCHEMA)
        return _sum_by_group(read_parquet(self.spark, schema, *self._tables(batch_ids)))

    def _tables(self, batch_ids: list[int]) -> list[str]:
        """Return table paths covering ``batch_ids``, using the latest snapshot where possible."""
        paths, pending_ids = [], set(batch_ids)
        for snapshot_id in storage.list_committed_numbers(
            self.spark, self.location, _SNAPSHOT
        )[-1:]:
            snapshot_dir = self._folder(_SNAPSHOT, snapshot_id)
            compacted_ids = json.loads(
                storage.read_text(self.spark, storage.join_path(snapshot_dir, _FOLDED))
            )
            if pending_ids.issuperset(compacted_ids):
                paths, pending_ids = [
                    storage.join_path(snapshot_dir, "totals")
                ], pending_ids.difference(compacted_ids)
        return paths + [
            self._folder(_BATCH, batch_id) for batch_id in sorted(pending_ids)
        ]

    def _fold(self, batch_ids: list[int]) -> None:
        snapshot_dir = self._folder(_SNAPSHOT, len(batch_ids))
        write_parquet(
            self._sum_of(batch_ids), storage.join_path(snapshot_dir, "totals")
        )
        storage.write_text(
            self.spark, storage.join_path(snapshot_dir, _FOLDED), json.dumps(batch_ids)
        )
        storage.mark_committed(self.spark, snapshot_dir)

    def _folder(self, prefix: str, number: int) -> str:
        return storage.join_path(self.location, f"{prefix}{number}")


def _sum_by_group(deltas: DataFrame) -> DataFrame:
    """Sum the deltas by group, dropping groups whose measures are all zero."""
    group_columns = [F.col(name).cast("string").alias(name) for name in GROUP_COLUMNS]
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)
        for name in MEASURE_COLUMNS
    ]
    return (
        deltas.groupBy(*group_columns)
        .agg(*sums)
        .filter(F.greatest(*map(F.abs, MEASURE_COLUMNS)) > 0)
    )
