"""Array-backed decision trees: split selection, row routing and ensemble scoring.

The root is node 1, and node n has children 2n and 2n + 1. A node's *totals* start with its row
count and target sum. A leaf has split index -1.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stayrate.models.binning import Splits, bin_features_by_set
from stayrate.shipping import ship_library

# Floating-point error must not split a pure node or break ties between equivalent splits.
_LEAST_GAIN, _TIED = 1e-18, 1 - 1e-9


def level_slice(level: int) -> slice:
    """Return the slice of node indices at ``level``, where the root is level 0."""
    return slice(1 << level, 2 << level)


def active_node_mask(node_splits: np.ndarray, level: int) -> np.ndarray:
    """Return a boolean mask of the nodes that exist at ``level``."""
    return (
        np.repeat(node_splits[level_slice(level - 1)] >= 0, 2)
        if level
        else np.ones(1, bool)
    )


def route_rows(
    node_splits: np.ndarray, level: int, split_masks: np.ndarray, rows: int
) -> np.ndarray:
    """Return each row's node index within ``level``. Rows that reach a leaf earlier go left."""
    right_masks, _ = _traverse_to_level(
        node_splits, level, split_masks, np.full(split_masks.shape[1], 255, np.uint8)
    )
    return _node_indices(right_masks, rows)


def find_rows_in_nodes(
    node_splits: np.ndarray,
    selected_nodes: np.ndarray,
    split_masks: np.ndarray,
    sample_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sampled rows that reach a selected node, and that node's index in the selection.

    ``selected_nodes`` has one boolean per node of the level; ``sample_mask`` has one bit per row.
    """
    num_nodes = len(selected_nodes)
    right_masks, node_masks = _traverse_to_level(
        node_splits, num_nodes.bit_length() - 1, split_masks, sample_mask
    )
    matched_mask = np.zeros_like(sample_mask)
    for node, row_mask in node_masks.items():
        if selected_nodes[node - num_nodes]:
            matched_mask |= row_mask
    row_indices = np.flatnonzero(np.unpackbits(matched_mask).view(bool))
    return row_indices, (np.cumsum(selected_nodes) - 1).take(
        _node_indices(right_masks, 8 * len(sample_mask)).take(row_indices)
    )


def _traverse_to_level(
    node_splits: np.ndarray,
    level: int,
    split_masks: np.ndarray,
    sample_mask: np.ndarray,
) -> tuple[list[np.ndarray], dict[int, np.ndarray]]:
    """Return bitmasks of the rows that go right at each step and reach each node of ``level``."""
    right_masks = []
    node_masks = {1: sample_mask}
    node_splits = node_splits.tolist()
    for _ in range(level):
        right_mask = np.zeros(split_masks.shape[1], np.uint8)
        child_masks = {}
        for node, row_mask in node_masks.items():
            if node_splits[node] >= 0:
                right_child_mask = child_masks[2 * node + 1] = (
                    row_mask & split_masks[node_splits[node]]
                )
                child_masks[2 * node] = row_mask ^ right_child_mask
                right_mask |= right_child_mask
        node_masks = child_masks
        right_masks.append(right_mask)
    return right_masks, node_masks


def _node_indices(right_masks: list[np.ndarray], rows: int) -> np.ndarray:
    indices = np.zeros(rows, np.min_scalar_type((1 << len(right_masks)) - 1))
    for right_mask in right_masks:
        indices += indices
        indices += np.unpackbits(right_mask, count=rows)
    return indices


def fill_sibling_sums(
    child_sums: np.ndarray, parent_sums: np.ndarray, is_computed: np.ndarray
) -> np.ndarray:
    """Return sums for a whole level, deriving each sibling as its parent minus the computed child."""
    level_sums = np.empty(
        (len(is_computed), *child_sums.shape[1:]),
        np.result_type(child_sums, parent_sums),
    )
    level_sums[is_computed], level_sums[~is_computed] = (
        child_sums,
        parent_sums - child_sums,
    )
    return level_sums


def find_best_splits(
    left_totals: np.ndarray, min_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split and child totals, given left-child totals by node and split.

    The best split maximises variance reduction, which is equivalent to Gini gain for two classes.
    Ties go to the first feature and threshold.
    """
    right_totals = left_totals[:, -1:] - left_totals
    counts = left_totals[..., 0], right_totals[..., 0]
    mean_diff = left_totals[..., 1] / np.maximum(counts[0], 1) - right_totals[
        ..., 1
    ] / np.maximum(counts[1], 1)
    gain = counts[0] * counts[1] * (mean_diff / np.maximum(counts[0][:, -1:], 1)) ** 2
    gain[np.minimum(*counts) < min_rows] = 0
    max_gain = gain.max(axis=1)
    best_splits = np.where(
        max_gain > _LEAST_GAIN, np.argmax(gain >= _TIED * max_gain[:, None], axis=1), -1
    )
    nodes = np.arange(len(best_splits))
    return best_splits, np.stack(
        [left_totals[nodes, best_splits], right_totals[nodes, best_splits]], axis=1
    )


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as per-node arrays of split indices and totals."""

    depth: int
    split: np.ndarray
    totals: np.ndarray

    @classmethod
    def sapling(cls, depth: int, totals: int) -> "Tree":
        """Create an empty tree preallocated for ``depth`` levels of splits."""
        return cls(
            depth, np.full(2 << depth, -1, np.int32), np.zeros((2 << depth, totals))
        )

    def extend(
        self, level: int, best_splits: np.ndarray, child_totals: np.ndarray
    ) -> None:
        """Store the output of ``find_best_splits`` for one level."""
        self.split[level_slice(level)] = best_splits
        self.totals[level_slice(level + 1)] = child_totals.reshape(2 << level, -1)
        if not level:
            self.totals[1] = child_totals[0].sum(axis=0)

    def smaller_nodes(self, level: int) -> np.ndarray:
        """Return a mask of the sibling with fewer rows in each pair, or of the root at level 0."""
        if not level:
            return np.ones(1, bool)
        row_counts = self.totals[level_slice(level), 0].reshape(-1, 2)
        return (row_counts.argmin(axis=1)[:, None] == (0, 1)).ravel()

    def leaf_totals(self) -> np.ndarray:
        """Return the leaf totals for each index that ``route_rows`` can return at full depth."""
        leaf_indices = np.arange(1 << self.depth)
        node = np.ones_like(leaf_indices)
        for shift in reversed(range(self.depth)):
            node = np.where(
                self.split[node] >= 0, 2 * node + (leaf_indices >> shift & 1), node
            )
        return self.totals[node]


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees reduced to their splits and their leaf values, indexed by node at full depth."""

    depth: int
    split: np.ndarray
    values: np.ndarray

    def add_to(
        self, sums: np.ndarray, split_masks: np.ndarray, rows: np.ndarray | None = None
    ) -> np.ndarray:
        """Add each tree's predictions to ``sums`` in order, for all rows or the indices in ``rows``."""
        for node_splits, leaf_values in zip(self.split, self.values):
            leaf_indices = route_rows(
                node_splits, self.depth, split_masks, 8 * split_masks.shape[1]
            )
            sums += leaf_values.take(
                leaf_indices[: len(sums)] if rows is None else leaf_indices.take(rows),
                axis=0,
            )
        return sums


@dataclass(frozen=True)
class EnsembleScorer:
    """A tree ensemble and the function that converts its summed predictions to probabilities."""

    votes: TreeEnsemble
    chance: Callable[[np.ndarray], np.ndarray]

    def __call__(self, split_masks: np.ndarray, rows: int) -> np.ndarray:
        return self.chance(
            self.votes.add_to(
                np.zeros((rows, *self.votes.values.shape[2:])), split_masks
            )
        )


def scores(
    spark: SparkSession,
    set_index: Column,
    splits: Sequence[Splits],
    scorers: Sequence[Sequence[EnsembleScorer]],
) -> Column:
    """Score each row's ``features``, returning an array with one probability per scorer of its set."""
    ship_library(spark)

    def predict_batch(vectors: pa.Array, set_indices: pa.Array) -> pa.Array:
        set_masks = set_indices.to_numpy() == np.arange(len(splits))[:, None]
        probabilities = np.empty((len(vectors), len(scorers[0])))
        for i, bins in enumerate(bin_features_by_set(vectors, set_masks, splits)):
            if num_rows := bins.shape[1]:
                split_masks = splits[i].sides(bins)
                probabilities[set_masks[i]] = np.column_stack(
                    [scorer(split_masks, num_rows) for scorer in scorers[i]]
                )
        return pa.ListArray.from_arrays(
            np.arange(0, probabilities.size + 1, probabilities.shape[1]),
            probabilities.ravel(),
        )

    return F.arrow_udf(predict_batch, "array<double>")(
        F.unwrap_udt("features"), set_index
    )
