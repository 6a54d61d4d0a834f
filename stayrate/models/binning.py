"""Bin training rows into compact blocks for histogram-based tree training."""

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stayrate.shipping import ship_library

BLOCK_ROWS = 160_000

# More codes per bundle mean fewer histograms to build, but more histogram bins to sum afterwards.
_LEAST_BUNDLE_CODES, _ROWS_PER_CODE = 256, 128
_VALUES_PER_BATCH = 1 << 22
_CHUNK_SCHEMA = "set_no long, part long, no long, data binary"


@dataclass(frozen=True)
class Splits:
    """Candidate tree splits, sorted by feature and threshold. Values above a threshold go right.

    ``rows`` and ``width`` are the row and feature counts of the training set they were found for.
    """

    feature: np.ndarray
    threshold: np.ndarray
    rows: int
    width: int

    @property
    def blocks(self) -> int:
        """The number of blocks needed for the training rows."""
        return math.ceil(self.rows / BLOCK_ROWS)

    @property
    def last_left_bin(self) -> np.ndarray:
        """For each split, the highest bin of its feature that goes left."""
        feature_start = np.searchsorted(self.feature, self.feature)
        return (np.arange(len(feature_start)) - feature_start).astype(np.uint8)

    @cached_property
    def cuts(self) -> list[np.ndarray]:
        """The thresholds of each feature."""
        return np.split(
            self.threshold, np.searchsorted(self.feature, np.arange(1, self.width))
        )

    def sides(self, bins: np.ndarray) -> np.ndarray:
        """Return a bitmap per split of the rows that go right. Sentinel split -1 sends all left."""
        bitmaps = np.zeros(
            (len(self.feature) + 1, math.ceil(bins.shape[1] / 8)), np.uint8
        )
        for split_no, (feature, last_bin) in enumerate(
            zip(self.feature, self.last_left_bin)
        ):
            bitmaps[split_no] = np.packbits(bins[feature] > last_bin)
        return bitmaps


def bin_features_by_set(
    vectors: pa.StructArray, set_masks: np.ndarray, splits: Sequence[Splits]
) -> list[np.ndarray]:
    """Bin unwrapped vectors into one (feature, row) array of bin indices per training set.

    A value's bin index is the number of thresholds below it. ``set_masks`` selects each set's rows.
    """
    width = splits[0].width
    chunks_by_set = [[] for _ in splits]
    batch_size = math.ceil(_VALUES_PER_BATCH / width)
    for start in range(0, max(len(vectors), 1), batch_size):
        dense = _dense(vectors.slice(start, batch_size), width)
        for set_splits, mask, chunks in zip(
            splits, set_masks[:, start : start + batch_size], chunks_by_set
        ):
            row_ids = np.flatnonzero(mask)
            bins = np.empty((width, len(row_ids)), np.uint8)
            for feature, values in enumerate(dense):
                bins[feature] = np.searchsorted(
                    set_splits.cuts[feature], values.take(row_ids)
                )
            chunks.append(bins)
    return [np.hstack(chunks) for chunks in chunks_by_set]


def _dense(vectors: pa.StructArray, width: int) -> np.ndarray:
    _, _, indices, values = vectors.flatten()
    lengths = pc.list_value_length(values).to_numpy()
    row_ids = np.repeat(np.arange(len(vectors)), lengths)
    feature_ids = np.arange(len(row_ids)) - (np.cumsum(lengths) - lengths)[row_ids]
    feature_ids[indices.is_valid().to_numpy(zero_copy_only=False)[row_ids]] = (
        indices.flatten().to_numpy()
    )
    dense = np.zeros((width, len(vectors)))
    dense[feature_ids, row_ids] = values.flatten().to_numpy()
    return dense


@dataclass(frozen=True)
class FeatureBundle:
    """A group of features with few enough distinct bin combinations to share one histogram.

    ``codes`` identifies each row's combination, and ``goes_left`` records whether a combination
    goes left at each of ``splits``.
    """

    codes: np.ndarray
    splits: np.ndarray
    goes_left: np.ndarray


def _bundle_features(bins: np.ndarray, splits: Splits) -> list[FeatureBundle]:
    max_codes = max(bins.shape[1] // _ROWS_PER_CODE, _LEAST_BUNDLE_CODES)
    code_type = np.min_scalar_type(max_codes - 1)
    groups = [([], np.zeros(bins.shape[1], code_type))]
    for feature in np.unique(splits.feature):
        bin_offsets = bins[feature].astype(np.intp) * max_codes
        for group_no, (features, codes) in enumerate(groups):
            joint_codes = bin_offsets + codes
            is_used = np.bincount(joint_codes) > 0
            if np.count_nonzero(is_used) <= max_codes:
                groups[group_no] = [*features, feature], (
                    np.cumsum(is_used) - 1
                ).astype(code_type)[joint_codes]
                break
        else:
            groups.append(([feature], bins[feature].astype(code_type)))

    bundles = []
    for features, codes in groups:
        row_by_code = np.zeros(int(codes.max()) + 1, np.intp)
        row_by_code[codes] = np.arange(len(codes))
        split_ids = np.flatnonzero(np.isin(splits.feature, features))
        goes_left = (
            bins[np.ix_(splits.feature[split_ids], row_by_code)].T
            <= splits.last_left_bin[split_ids]
        )
        goes_left = np.column_stack([goes_left, np.ones(len(row_by_code), bool)])
        bundles.append(FeatureBundle(codes, np.append(split_ids, -1), goes_left))
    return bundles


@dataclass(frozen=True)
class RowBlock:
    """A block of rows from one training set. ``sides`` and ``flags`` are bitmaps over its rows."""

    set_no: int
    block_no: int
    copy_no: int
    labels: np.ndarray
    flags: np.ndarray
    sides: np.ndarray
    bundles: list[FeatureBundle]


def build_binned_blocks(
    training_df: DataFrame,
    set_filters: Sequence[Column],
    splits: Sequence[Splits],
    num_partitions: int,
    num_replicas: int = 1,
    flags: Sequence[Column] = (),
) -> RDD:
    """Build an RDD with ``num_replicas`` of each ``RowBlock``, spread evenly over its partitions.

    ``set_filters`` are the predicates that select each training set. Rows are scanned once, however
    many sets they belong to. A block concatenates whole input partitions of its set in order, so it
    is identical on any cluster. ``flags`` are random draws: a set's nth row in a partition gets the
    nth draw, as if the set had been scanned on its own.
    """
    ship_library(training_df.sparkSession)
    block_counts = [set_splits.blocks for set_splits in splits]
    block_offsets = np.cumsum([0, *block_counts]).tolist()
    rows = training_df.select(
        F.spark_partition_id().alias("part"),
        F.unwrap_udt("features").alias("features"),
        (F.col("label") == 1).alias("label"),
        F.array(*(predicate.eqNullSafe(True) for predicate in set_filters)).alias(
            "sets"
        ),
        F.array(*flags).cast("array<boolean>").alias("flags"),
    )
    chunks = rows.mapInArrow(partial(_serialize_chunks, splits=splits), _CHUNK_SCHEMA)

    def key_by_block(chunk: Row) -> list[tuple]:
        block_no = chunk.part % block_counts[chunk.set_no]
        return [
            ((chunk.set_no, block_no, replica), tuple(chunk))
            for replica in range(num_replicas)
        ]

    return (
        chunks.rdd.flatMap(key_by_block)
        .groupByKey(
            num_partitions,
            lambda key: (block_offsets[key[0]] + key[1]) * num_replicas + key[2],
        )
        .map(lambda group: _assemble_block(*group, splits[group[0][0]]))
    )


def _serialize_chunks(
    batches: Iterator[pa.RecordBatch], splits: Sequence[Splits]
) -> Iterator[pa.RecordBatch]:
    pending_flags = [[] for _ in splits]
    batch_size = math.ceil(_VALUES_PER_BATCH / splits[0].width)
    slices = (
        batch.slice(start, batch_size)
        for batch in batches
        for start in range(0, len(batch), batch_size)
    )
    for chunk_no, batch in enumerate(slices):
        partition_id = batch["part"][0].as_py()
        labels = batch["label"].to_numpy(zero_copy_only=False)
        set_masks = _lists_to_matrix(batch["sets"]).T
        flags = _lists_to_matrix(batch["flags"])
        packed_flags = np.packbits(flags, axis=1)
        for set_no, bins in enumerate(
            bin_features_by_set(batch["features"], set_masks, splits)
        ):
            set_flags, *pending_flags[set_no] = np.vsplit(
                np.vstack([*pending_flags[set_no], packed_flags]), [bins.shape[1]]
            )
            if len(set_flags):
                set_flags = np.unpackbits(set_flags, axis=1, count=flags.shape[1])
                bits = np.packbits(
                    np.column_stack([labels[set_masks[set_no]], set_flags]).T.copy(),
                    axis=1,
                )
                data = pickle.dumps((bins, bits))
                chunk = {
                    "set_no": set_no,
                    "part": partition_id,
                    "no": chunk_no,
                    "data": data,
                }
                yield pa.RecordBatch.from_pylist([chunk])


def _lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _assemble_block(
    key: tuple[int, int, int], chunks: Iterable[tuple], splits: Splits
) -> RowBlock:
    payloads = [pickle.loads(data) for *_, data in sorted(chunks)]
    bins = np.hstack([chunk_bins for chunk_bins, _ in payloads])
    flags = np.hstack(
        [
            np.unpackbits(bits, axis=1, count=chunk_bins.shape[1])
            for chunk_bins, bits in payloads
        ]
    )
    labels = flags[0].copy()
    flags = np.packbits(flags[1:], axis=1)
    return RowBlock(
        *key, labels, flags, splits.sides(bins), _bundle_features(bins, splits)
    )
