"""Random forest training, with one Spark job per level across all trees of all forests.

For each row block, tasks count the rows of each class that go left at each node's candidate splits.
A shuffle keyed by tree batch sums the per-block counts and selects the best splits. No task handles
more than one block, and only the trees are collected to the driver.

Only the smaller of two sibling nodes is counted. The other's counts are derived by subtracting from
the parent's (histogram subtraction), which stay cached on the executors for one level.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark import Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame

from stayrate.models import trees
from stayrate.models.binning import RowBlock, Splits, build_binned_blocks
from stayrate.models.trees import EnsembleScorer, Tree, TreeEnsemble
from stayrate.sources.storage import cached

_TREES_PER_BATCH = 10
# Histogram subtraction needs counts for every split. Above this many counts per tree, only the
# splits of the sampled features are shuffled.
_MAX_KEPT_COUNTS = 1 << 17
# A row's bootstrap weight is Poisson(1): the number of CDF thresholds its uniform draw reaches.
_POISSON_CDF_THRESHOLDS = np.cumsum(
    [2**32 / math.e / math.factorial(n) for n in range(11)]
).astype("u4")
_NUM_COMMON_THRESHOLDS = 5
_ROW_DRAWS, _FEATURE_DRAWS = range(2)

# (training set index, hyperparameter index, index of the batch's first tree)
BatchKey = tuple[int, int, int]


class ForestParams(Protocol):
    """Hyperparameters of a random forest."""

    features_per_split: int
    depth: int
    trees: int


@dataclass(frozen=True)
class GrownForest:
    """A trained forest: its trees and the candidate splits they reference."""

    splits: Splits
    trees: list[Tree]

    def first(self, count: int) -> "GrownForest":
        """Return the forest truncated to its first ``count`` trees."""
        return GrownForest(self.splits, self.trees[:count])

    def scorer(self) -> EnsembleScorer:
        """Return a scorer whose churn probabilities exactly match MLlib's."""
        total, churned = np.array(
            [tree.leaf_totals() for tree in self.trees]
        ).transpose(2, 0, 1)
        class_probs = (
            np.stack([total - churned, churned], axis=2)
            / np.maximum(total, 1)[..., None]
        )
        ensemble = TreeEnsemble(
            self.trees[0].depth,
            np.array([tree.split for tree in self.trees]),
            class_probs,
        )
        return EnsembleScorer(ensemble, _votes_to_probability)


def _votes_to_probability(votes: np.ndarray) -> np.ndarray:
    return votes[:, 1] / np.maximum(votes[:, 0] + votes[:, 1], np.finfo(float).tiny)


def train_forests(
    training_df: DataFrame,
    set_filters: Sequence[Column],
    splits: Sequence[Splits],
    param_grid: Sequence[ForestParams],
    seed: int,
) -> list[list[GrownForest]]:
    """Train one forest per training set and ``param_grid`` entry, each independent of the others."""
    sc = training_df.sparkSession.sparkContext
    num_blocks = sum(set_splits.blocks for set_splits in splits)
    # With too few blocks to saturate the cluster, replicate them and divide the trees among replicas.
    num_batches = math.ceil(
        max(params.trees for params in param_grid) / _TREES_PER_BATCH
    )
    num_replicas = min(math.ceil(2 * sc.defaultParallelism / num_blocks), num_batches)
    num_partitions = num_blocks * num_replicas
    forests = {
        (set_no, param_no): [
            Tree.sapling(params.depth, totals=2) for _ in range(params.trees)
        ]
        for set_no in range(len(set_filters))
        for param_no, params in enumerate(param_grid)
    }
    num_reducers = min(num_partitions, num_batches * len(forests))
    parent_counts = None
    blocks_rdd = build_binned_blocks(
        training_df, set_filters, splits, num_partitions, num_replicas
    )
    with cached(blocks_rdd) as blocks, ExitStack() as cleanup:
        for depth in range(max(params.depth for params in param_grid)):
            structure_bc = sc.broadcast(
                {
                    key: _level_structure(forest, depth)
                    for key, forest in forests.items()
                    if forest[0].depth > depth
                }
            )
            cleanup.callback(structure_bc.destroy)
            aggregator = _LevelAggregator(
                depth, structure_bc, splits, param_grid, seed % 2**64, num_replicas
            )
            counts = blocks.flatMap(aggregator.count).reduceByKey(
                _merge_counts, num_reducers
            )
            if parent_counts is not None:
                counts = counts.leftOuterJoin(
                    parent_counts.filter(aggregator.is_parent), num_reducers
                )
                counts = counts.map(aggregator.complete, preservesPartitioning=True)
            if any(params.depth > depth + 1 for params in param_grid):
                cleanup.callback(counts.persist(StorageLevel.MEMORY_AND_DISK).unpersist)
            for (set_no, param_no, first_tree), batch_splits in counts.map(
                aggregator.choose
            ).collect():
                for tree, best_splits in zip(
                    forests[set_no, param_no][first_tree:], batch_splits
                ):
                    tree.extend(depth, *best_splits)
            counts.cleanShuffleDependencies()
            if parent_counts is not None:
                parent_counts.unpersist()
            parent_counts = counts
    return [
        [
            GrownForest(set_splits, [*map(_prune_tree, forests[set_no, i])])
            for i in range(len(param_grid))
        ]
        for set_no, set_splits in enumerate(splits)
    ]


def _level_structure(forest: list[Tree], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each tree's splits above ``depth`` and a mask of the smaller siblings at that depth."""
    node_splits = np.array([tree.split[: 1 << depth] for tree in forest])
    return node_splits, np.array([tree.smaller_nodes(depth) for tree in forest])


def _merge_counts(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return _downcast_counts(np.add(one, other, dtype=np.uint64))


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


@dataclass(frozen=True)
class _LevelAggregator:
    """Aggregates class counts and selects splits for one tree level.

    A batch's counts are ordered by tree, node, class and split.
    """

    depth: int
    above: Broadcast
    splits: Sequence[Splits]
    settings: Sequence[ForestParams]
    seed: int
    copies: int

    def count(self, block: RowBlock) -> Iterator[tuple[BatchKey, np.ndarray]]:
        """Yield, per tree batch, the block's class counts for the left child of each split."""
        num_trees = {
            i: params.trees
            for i, params in enumerate(self.settings)
            if params.depth > self.depth
        }
        max_trees = max(num_trees.values())
        # float32 represents integers exactly up to 2 ** 24.
        dtype = (
            np.float32
            if len(block.labels) * len(_POISSON_CDF_THRESHOLDS) < 2**24
            else np.float64
        )
        goes_left = [bundle.goes_left.astype(dtype) for bundle in block.bundles]
        for first_tree in range(0, max_trees, _TREES_PER_BATCH)[
            block.copy_no :: self.copies
        ]:
            counts = {
                param_no: []
                for param_no in num_trees
                if first_tree < num_trees[param_no]
            }
            for tree_no in range(
                first_tree, min(first_tree + _TREES_PER_BATCH, max_trees)
            ):
                param_indices = [
                    param_no for param_no in counts if tree_no < num_trees[param_no]
                ]
                for param_no, left_counts in zip(
                    param_indices,
                    self._count_tree(block, goes_left, tree_no, param_indices),
                ):
                    counts[param_no].append(left_counts)
            for param_no, tree_counts in counts.items():
                yield (block.set_no, param_no, first_tree), _downcast_counts(
                    np.concatenate(tree_counts)
                )

    def is_parent(self, batch_counts: tuple[BatchKey, np.ndarray]) -> bool:
        """Return whether a batch's previous-level counts are needed for histogram subtraction."""
        (set_no, param_no, _), _ = batch_counts
        return self._subtracts(set_no, param_no)

    def complete(self, joined: tuple[BatchKey, tuple]) -> tuple[BatchKey, np.ndarray]:
        """Return a batch's counts for all nodes, deriving larger siblings from any parent counts."""
        (set_no, param_no, first_tree), (counts, parent_counts) = joined
        if parent_counts is not None:
            smaller_mask = self.above.value[set_no, param_no][1][
                first_tree : first_tree + _TREES_PER_BATCH
            ]
            counts = _downcast_counts(
                trees.fill_sibling_sums(counts, parent_counts, smaller_mask.ravel())
            )
        return (set_no, param_no, first_tree), counts

    def choose(
        self, batch_counts: tuple[BatchKey, np.ndarray]
    ) -> tuple[BatchKey, list]:
        """Return the ``find_best_splits`` result for each tree in a batch."""
        (set_no, param_no, first_tree), counts = batch_counts
        batch_splits = []
        for tree_no in range(
            first_tree,
            min(first_tree + _TREES_PER_BATCH, self.settings[param_no].trees),
        ):
            split_mask = self._tried(set_no, param_no, tree_no)
            if self._subtracts(set_no, param_no):
                left_counts = np.multiply(
                    counts[: len(split_mask)], split_mask, dtype=float
                )
                consumed = len(split_mask)
            else:
                left_counts = np.zeros(split_mask.shape)
                consumed = np.count_nonzero(split_mask)
                left_counts[split_mask] = counts[:consumed]
            counts = counts[consumed:]
            left_counts[:, 0] += left_counts[:, 1]
            batch_splits.append(
                trees.find_best_splits(left_counts.transpose(0, 2, 1), min_rows=1)
            )
        return (set_no, param_no, first_tree), batch_splits

    def _count_tree(
        self,
        block: RowBlock,
        goes_left: list[np.ndarray],
        tree_no: int,
        param_indices: list[int],
    ) -> Iterator[np.ndarray]:
        """Yield the counts for tree ``tree_no`` of each forest. These trees share a bootstrap sample."""
        row_weights = _bootstrap_weights(
            [self.seed, _ROW_DRAWS, tree_no, block.block_no], len(block.labels)
        )
        in_bag, cache = np.packbits(row_weights > 0), {}
        for param_no in param_indices:
            node_splits, smaller_mask = (
                arr[tree_no] for arr in self.above.value[block.set_no, param_no]
            )
            if self._subtracts(block.set_no, param_no):
                cache_key = node_splits.tobytes()
                if cache_key not in cache:
                    cache[cache_key] = _left_child_counts(
                        block, goes_left, node_splits, smaller_mask, in_bag, row_weights
                    )
                yield cache[cache_key]
            else:
                left_counts = _left_child_counts(
                    block,
                    goes_left,
                    node_splits,
                    np.ones_like(smaller_mask),
                    in_bag,
                    row_weights,
                )
                yield left_counts[self._tried(block.set_no, param_no, tree_no)]

    def _subtracts(self, set_no: int, no: int) -> bool:
        return (
            len(self.splits[set_no].feature) << self.settings[no].depth
            <= _MAX_KEPT_COUNTS
        )

    def _tried(self, set_no: int, no: int, tree_no: int) -> np.ndarray:
        """Return a (node, class, split) mask of the sampled features' splits, plus -1 for totals."""
        splits = self.splits[set_no]
        features_per_split = self.settings[no].features_per_split
        is_active = trees.active_node_mask(
            self.above.value[set_no, no][0][tree_no], self.depth
        )[:, None]
        rng = np.random.default_rng([self.seed, _FEATURE_DRAWS, tree_no, self.depth])
        feature_mask = (
            rng.random((len(is_active), splits.width)).argsort(axis=1)
            < features_per_split
        )
        split_mask = np.hstack(
            [feature_mask.take(splits.feature, axis=1) & is_active, is_active]
        )
        return split_mask[:, None].repeat(2, axis=1)


def _bootstrap_weights(seed: list[int], size: int) -> np.ndarray:
    """Return how many times each of ``size`` rows appears in a Poisson bootstrap sample."""
    draws = np.random.PCG64(seed).random_raw(size // 2 + 1).view(np.uint32)[:size]
    weights = np.zeros(size, np.uint8)
    for threshold in _POISSON_CDF_THRESHOLDS[:_NUM_COMMON_THRESHOLDS]:
        weights += (draws >= threshold).view(np.uint8)
    tail_rows = np.flatnonzero(weights == _NUM_COMMON_THRESHOLDS)
    weights[tail_rows] = np.searchsorted(
        _POISSON_CDF_THRESHOLDS, draws.take(tail_rows), side="right"
    )
    return weights


def _left_child_counts(
    block: RowBlock,
    goes_left: list[np.ndarray],
    node_splits: np.ndarray,
    node_mask: np.ndarray,
    in_bag: np.ndarray,
    row_weights: np.ndarray,
) -> np.ndarray:
    """Return weighted counts of the in-bag rows that go left, by selected node, class and split."""
    row_ids, group_ids = trees.find_rows_in_nodes(
        node_splits, node_mask, block.sides, in_bag
    )
    group_ids += group_ids
    group_ids += block.labels.take(row_ids)
    num_groups = 2 * np.count_nonzero(node_mask)
    weights = row_weights.take(row_ids).astype(goes_left[0].dtype)
    max_codes = max(map(len, goes_left))
    group_ids *= max_codes
    left_counts = np.empty((num_groups, len(block.sides)), weights.dtype)
    for bundle, left_mask in zip(block.bundles, goes_left):
        histogram = np.zeros(num_groups * max_codes, weights.dtype)
        np.add.at(histogram, group_ids + bundle.codes.take(row_ids), weights)
        left_counts[:, bundle.splits] = (
            histogram.reshape(num_groups, max_codes)[:, : len(left_mask)] @ left_mask
        )
    return left_counts.reshape(-1, 2, len(block.sides))


def _prune_tree(tree: Tree) -> Tree:
    """Merge sibling leaves that predict the same class, as MLlib does."""
    predicts_churn = 2 * tree.totals[:, 1] > tree.totals[:, 0]
    for level in reversed(range(tree.depth)):
        children = trees.level_slice(level + 1)
        is_leaf = tree.split[children] < 0
        predictions = predicts_churn[children]
        can_merge = (
            is_leaf[::2] & is_leaf[1::2] & (predictions[::2] == predictions[1::2])
        )
        tree.split[trees.level_slice(level)][can_merge] = -1
    return tree
