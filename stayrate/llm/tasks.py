"""Helpers for running Python code in Spark tasks on Arrow batches of a few megabytes."""

import itertools
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayrate.shipping import ship_library

SLICE_BYTES = 2 << 20
ROWS_PER_BATCH = 512

Batches = Iterator[pa.RecordBatch]


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``target_bytes`` bytes each, without splitting a text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_points = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
    return itertools.starmap(
        slice, itertools.pairwise([0, *split_points.tolist(), len(texts)])
    )


def make_text_udf(
    spark: SparkSession, function: Callable[[pa.Array], Iterable], fields: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that returns a struct for each text.

    ``function`` takes a slice of the texts and returns one array per field in the DDL schema
    ``fields``.
    """
    ship_library(spark)
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)

    def apply(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.record_batch(
                list(function(texts[row_slice])), schema=arrow_schema
            ).to_struct_array()
            for row_slice in slice_by_bytes(texts)
        ]
        return pa.concat_arrays(chunks)

    # Mark as nondeterministic, or the optimizer re-evaluates the UDF for each filter on its result.
    return F.arrow_udf(apply, schema).asNondeterministic()


def map_batches(
    frame: DataFrame, function: Callable[[Batches], Iterator[Iterable]], fields: str
) -> DataFrame:
    """Apply ``function`` to each partition's Arrow batches.

    For each output batch, ``function`` yields one array per field in the DDL schema ``fields``.
    """
    ship_library(frame.sparkSession)
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Batches) -> Batches:
        for columns in function(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return frame.mapInArrow(apply, schema)


def map_rows(
    frame: DataFrame, function: Callable[[Iterator[dict]], Iterator[tuple]], fields: str
) -> DataFrame:
    """Apply ``function`` to each partition's rows. Intended for rows that contain a full text."""

    def apply(batches: Batches) -> Iterator[Iterable]:
        results = function(
            row
            for batch in batches
            for start in range(0, len(batch), ROWS_PER_BATCH)
            for row in batch.slice(start, ROWS_PER_BATCH).to_pylist()
        )
        while rows := list(itertools.islice(results, ROWS_PER_BATCH)):
            yield map(list, zip(*rows))

    return map_batches(frame, apply, fields)


def map_groups(
    frame: DataFrame,
    keys: list[str],
    function: Callable[[Iterator[list[dict]]], Iterator[tuple]],
    fields: str,
) -> DataFrame:
    """Repartition by ``keys`` and apply ``function`` to each partition's groups.

    Each group is loaded into memory, so group sizes must be bounded.
    """

    def apply(rows: Iterator[dict]) -> Iterator[tuple]:
        return function(
            list(group) for _, group in itertools.groupby(rows, itemgetter(*keys))
        )

    return map_rows(frame.repartition(*keys).sortWithinPartitions(*keys), apply, fields)


def dictionary_encode_words(
    split_texts: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Dictionary-encode non-empty words; return their row indices, word ids and the vocabulary."""
    words = split_texts.flatten()
    row_indices = np.repeat(
        np.arange(len(split_texts)), split_texts.value_lengths().to_numpy()
    )
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_non_empty).dictionary_encode()
    return row_indices[is_non_empty], encoded.indices.to_numpy(), encoded.dictionary
