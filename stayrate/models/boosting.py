"""Gradient boosting with log loss, where one Spark job adds a level to every model's current tree.

Tasks aggregate the gradients of cached row blocks by node and split, and the driver selects the
best splits from those sums. Thresholds, row samples, gradients and tree weights match MLlib's
``GBTClassifier``, and so do the trees, except for tie-breaking between equally good splits.

Only the smaller of two sibling nodes is aggregated. The other's sums are derived by subtracting
from the parent's (histogram subtraction).
"""

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Protocol

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrate.models import trees
from stayrate.models.binning import RowBlock, Splits, build_binned_blocks
from stayrate.models.trees import EnsembleScorer, Tree, TreeEnsemble
from stayrate.sources.storage import ensure_checkpoint_dir

# Finished trees are sent to the executors on every pass until they are added to the cached margins.
_PASSES_PER_CACHE = 12
_PASSES_PER_CHECKPOINT = 120
_MAX_TASK_BLOCKS, _SUMS_PER_MERGE = 32, 64
_MAX_SQUARED_TARGET = 16
# Every pass reads all blocks, so they are cached without compression.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Split statistics keyed by (training set index, hyperparameter index).
SplitStats = dict[tuple[int, int], np.ndarray]


class BoostingParams(Protocol):
    """Hyperparameters of a gradient-boosted model."""

    trees: int
    depth: int
    shrinkage: float
    min_leaf_rows: int
    rows_per_tree: float


@dataclass(frozen=True)
class GrownBoosting:
    """A trained boosted model: its weighted trees and the candidate splits they reference."""

    splits: Splits
    trees: list[tuple[Tree, float]]

    def first(self, count: int) -> "GrownBoosting":
        """Return the model truncated to its first ``count`` trees."""
        return GrownBoosting(self.splits, self.trees[:count])

    def scorer(self) -> EnsembleScorer:
        """Return a scorer that predicts churn probability."""
        return EnsembleScorer(_to_ensemble(self.trees), _margin_to_probability)


def _to_ensemble(weighted_trees: list[tuple[Tree, float]]) -> TreeEnsemble:
    leaf_stats = [(tree.leaf_totals(), weight) for tree, weight in weighted_trees]
    return TreeEnsemble(
        max((tree.depth for tree, _ in weighted_trees), default=0),
        np.array([tree.split for tree, _ in weighted_trees]),
        np.array(
            [
                stats[:, 1] / np.maximum(stats[:, 0], 1) * weight
                for stats, weight in leaf_stats
            ]
        ),
    )


def _margin_to_probability(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-2 * margins))


@dataclass(frozen=True)
class _ModelUpdate:
    """Model state sent to tasks: the current tree and any trees not yet in the cached margins."""

    tree_no: int
    split: np.ndarray
    smaller: np.ndarray
    uncached: TreeEnsemble


@dataclass
class _BoostingState:
    """Driver-side training state of one model."""

    setting: BoostingParams
    tree: Tree
    level: int = 0
    parents: np.ndarray | None = None
    cached_trees: int = 0
    finished: list[tuple[Tree, float]] = field(default_factory=list)

    @property
    def is_done(self) -> bool:
        return len(self.finished) >= self.setting.trees

    def step(self) -> _ModelUpdate:
        uncached = _to_ensemble(self.finished[self.cached_trees :])
        smaller_mask = self.tree.smaller_nodes(self.level)
        return _ModelUpdate(len(self.finished), self.tree.split, smaller_mask, uncached)

    def advance(self, left_stats: np.ndarray) -> None:
        if self.level:
            left_stats = trees.fill_sibling_sums(
                left_stats, self.parents, self.tree.smaller_nodes(self.level)
            )
        left_stats[~trees.active_node_mask(self.tree.split, self.level)] = 0
        self.parents = left_stats
        self.tree.extend(
            self.level, *trees.find_best_splits(left_stats, self.setting.min_leaf_rows)
        )
        self.level += 1
        if self.level == self.tree.depth:
            self.finished.append(
                (self.tree, self.setting.shrinkage if self.finished else 1.0)
            )
            self.tree, self.level = Tree.sapling(self.tree.depth, totals=3), 0


def train_boosted_models(
    training_df: DataFrame,
    set_filters: Sequence[Column],
    splits: Sequence[Splits],
    param_grid: Sequence[BoostingParams],
    seed: int,
) -> list[list[GrownBoosting]]:
    """Train one model per training set and ``param_grid`` entry, each independent of the others.

    All entries in ``param_grid`` must have the same ``rows_per_tree``.
    """
    sc = training_df.sparkSession.sparkContext
    ensure_checkpoint_dir(training_df.sparkSession)
    [sample_rate] = {params.rows_per_tree for params in param_grid}
    sample_flags = [
        F.rand(seed + i + 1) < sample_rate
        for i in range(max(params.trees for params in param_grid))
    ]
    num_blocks = sum(set_splits.blocks for set_splits in splits)
    num_partitions = max(
        min(num_blocks, sc.defaultParallelism), math.ceil(num_blocks / _MAX_TASK_BLOCKS)
    )
    reduce_depth = max(math.ceil(math.log(num_partitions, _SUMS_PER_MERGE)), 1)
    # Multiples of this unit sum without rounding error, so results do not depend on block order.
    units = [
        2 * np.spacing(float(_MAX_SQUARED_TARGET * set_splits.rows))
        for set_splits in splits
    ]
    param_indices = range(len(param_grid))
    models = {
        (set_no, param_no): _BoostingState(
            param_grid[param_no], Tree.sapling(param_grid[param_no].depth, totals=3)
        )
        for set_no, param_no in itertools.product(
            range(len(set_filters)), param_indices
        )
    }

    blocks = build_binned_blocks(
        training_df, set_filters, splits, num_partitions, flags=sample_flags
    )
    initial_rdd = blocks.map(
        lambda block: (block, {i: np.zeros(len(block.labels)) for i in param_indices})
    )
    cached_rdds = [initial_rdd.persist(_STORAGE_LEVEL)]
    try:
        for pass_no in range(
            1, max(params.trees * params.depth for params in param_grid) + 1
        ):
            active_models = {
                key: model for key, model in models.items() if not model.is_done
            }
            if pass_no % _PASSES_PER_CACHE == 0:
                new_trees = {
                    key: model.step().uncached for key, model in active_models.items()
                }
                cached_rdds.append(
                    cached_rdds[-1]
                    .map(partial(_update_margins, new_trees))
                    .persist(_STORAGE_LEVEL)
                )
                for model in active_models.values():
                    model.cached_trees = len(model.finished)
            if pass_no % _PASSES_PER_CHECKPOINT == 0:
                cached_rdds[-1].checkpoint()
            updates = {key: model.step() for key, model in active_models.items()}
            stats_rdd = cached_rdds[-1].mapPartitions(
                partial(_compute_partition_stats, updates, units)
            )
            for key, left_stats in stats_rdd.treeReduce(
                _merge_stats, reduce_depth
            ).items():
                models[key].advance(left_stats)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return [
        [
            GrownBoosting(set_splits, models[set_no, param_no].finished)
            for param_no in param_indices
        ]
        for set_no, set_splits in enumerate(splits)
    ]


def _update_margins(
    votes: dict[tuple[int, int], TreeEnsemble], state: tuple[RowBlock, dict]
) -> tuple:
    block, margins = state
    ensembles = {
        i: ensemble for (set_no, i), ensemble in votes.items() if set_no == block.set_no
    }
    return block, {
        i: ensemble.add_to(margins[i].copy(), block.sides)
        for i, ensemble in ensembles.items()
    }


def _compute_partition_stats(
    steps: dict, units: list[float], states: Iterable[tuple]
) -> Iterator[SplitStats]:
    block_stats = (
        {
            (set_no, param_no): _left_child_stats(
                block, margins[param_no], update, units[set_no]
            )
        }
        for block, margins in states
        for (set_no, param_no), update in steps.items()
        if set_no == block.set_no
    )
    yield reduce(_merge_stats, block_stats, {})


def _merge_stats(one: SplitStats, other: SplitStats) -> SplitStats:
    return one | {key: one.get(key, 0) + stats for key, stats in other.items()}


def _left_child_stats(
    block: RowBlock, margins: np.ndarray, update: _ModelUpdate, unit: float
) -> np.ndarray:
    """Return the count, target sum and sum of squared targets of the sampled rows that go left.

    The result is indexed by node (smaller siblings only), split and statistic.
    """
    row_ids, node_ids = trees.find_rows_in_nodes(
        update.split, update.smaller, block.sides, block.flags[update.tree_no]
    )
    target = 2.0 * block.labels.take(row_ids) - 1
    if update.tree_no:
        margins = update.uncached.add_to(margins.take(row_ids), block.sides, row_ids)
        target = 4 * target / (1 + np.exp(2 * target * margins))
    num_nodes = np.count_nonzero(update.smaller)
    stat_weights = (None, target, target * target)
    left_stats = np.empty((3 * num_nodes, len(block.sides)))
    for bundle in block.bundles:
        num_codes = len(bundle.goes_left)
        bin_ids = node_ids * num_codes + bundle.codes.take(row_ids)
        histograms = np.array(
            [
                np.bincount(bin_ids, weights, num_nodes * num_codes)
                for weights in stat_weights
            ],
            float,
        )
        left_stats[:, bundle.splits] = histograms.reshape(
            -1, num_codes
        ) @ bundle.goes_left.astype(float)
    return (
        (np.rint(left_stats / unit) * unit).reshape(3, num_nodes, -1).transpose(1, 2, 0)
    )
