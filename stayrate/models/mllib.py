"""MLlib interop: find candidate splits and convert array-backed trees to MLlib models.

Only the driver imports this module, so Python workers avoid the cost of loading MLlib.
"""

import json
from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayrate.models.binning import Splits
from stayrate.models.boosting import GrownBoosting
from stayrate.models.forests import GrownForest
from stayrate.models.trees import Tree
from stayrate.sources.storage import join_path, new_run_folder, write_text
from stayrate.sources.tables import create_dataframe, write_parquet

_TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
_NODE_DATA_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: long,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
>"""

# Maps a node's totals to MLlib's (prediction, impurity, impurityStats).
NodeStatsFn = Callable[[list[float]], tuple[float, float, list[float]]]


def find_candidate_splits(train_df: DataFrame, seed: int) -> Splits:
    """Return the split thresholds MLlib would consider: up to 31 quantiles per feature."""
    # MLlib's findSplits has no Python wrapper, so call it through the JVM gateway.
    jvm = train_df.sparkSession._jvm
    ml = jvm.org.apache.spark.ml
    mllib = jvm.org.apache.spark.mllib
    column_params = DecisionTreeRegressor()
    instances = _scala_object(ml.util, "DatasetUtils").extractInstances(
        column_params._java_obj, train_df._jdf, jvm.scala.Option.empty()
    )
    strategy = mllib.tree.configuration.Strategy.defaultStrategy("Regression")
    metadata = ml.tree.impl.DecisionTreeMetadata.buildMetadata(instances, strategy)
    java_splits = _scala_object(ml.tree.impl, "RandomForest").findSplits(
        instances, metadata, seed
    )
    splits_by_feature = (java_splits[i] for i in range(len(java_splits)))
    thresholds = [
        [splits[i].threshold() for i in range(len(splits))]
        for splits in splits_by_feature
    ]
    feature_indices = np.repeat(
        np.arange(len(thresholds)), [len(values) for values in thresholds]
    )
    return Splits(
        feature_indices,
        np.concatenate(thresholds),
        metadata.numExamples(),
        len(thresholds),
    )


def _scala_object(package, name: str):
    return getattr(getattr(package, f"{name}$"), "MODULE$")


class ForestModel(RandomForestClassificationModel):
    """An MLlib random forest that retains its tree arrays for vectorized batch scoring."""

    def __init__(
        self, loaded_model: RandomForestClassificationModel, forest: GrownForest
    ):
        super().__init__(loaded_model._java_obj)
        self._resetUid(loaded_model.uid)
        self._transfer_params_from_java()
        # Keep a reference to the original wrapper: garbage-collecting it releases the Java object.
        self._loaded, self.grown = loaded_model, forest


def to_forest_model(
    spark: SparkSession, forest: GrownForest, estimator: RandomForestClassifier
) -> ForestModel:
    """Convert a trained forest to an MLlib model with the estimator's parameters."""
    model_classes = RandomForestClassificationModel, DecisionTreeClassificationModel
    weighted_trees = [(tree, 1.0) for tree in forest.trees]
    return ForestModel(
        _build_mllib_model(
            spark, *model_classes, estimator, forest.splits, weighted_trees, _class_node
        ),
        forest,
    )


def _class_node(totals: list[float]) -> tuple[float, float, list[float]]:
    row_count, churn_count = totals
    churn_rate = churn_count / max(row_count, 1)
    return (
        float(churn_rate > 0.5),
        2 * churn_rate * (1 - churn_rate),
        [row_count - churn_count, churn_count],
    )


def to_gbt_model(
    spark: SparkSession, ensemble: GrownBoosting, estimator: GBTClassifier
) -> GBTClassificationModel:
    """Convert trained boosted trees to an MLlib model with the estimator's parameters."""
    model_classes = GBTClassificationModel, DecisionTreeRegressionModel
    return _build_mllib_model(
        spark, *model_classes, estimator, ensemble.splits, ensemble.trees, _mean_node
    )


def _mean_node(totals: list[float]) -> tuple[float, float, list[float]]:
    mean, mean_square = (total / max(totals[0], 1) for total in totals[1:])
    return mean, max(mean_square - mean**2, 0.0), totals


def _build_mllib_model(
    spark: SparkSession,
    model_class: type[Model],
    tree_class: type[Model],
    estimator: Estimator,
    splits: Splits,
    weighted_trees: Sequence[tuple[Tree, float]],
    node_stats_fn: NodeStatsFn,
) -> Model:
    """Write the trees and estimator parameters in MLlib's persistence format and load the model."""
    model_dir = new_run_folder(spark, "trees")
    base_metadata = {
        "class": _java_class_name(tree_class),
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": estimator.uid,
        "paramMap": {},
        "defaultParamMap": {},
    }
    param_map = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }
    dimensions = {
        "numFeatures": splits.width,
        "numClasses": 2,
        "numTrees": len(weighted_trees),
    }
    metadata_json = json.dumps(
        base_metadata
        | dimensions
        | {"class": _java_class_name(model_class), "paramMap": param_map}
    )
    write_text(spark, join_path(model_dir, "metadata", "part-00000"), metadata_json)

    tree_rows = (
        (tree_id, json.dumps(base_metadata), weight)
        for tree_id, (_, weight) in enumerate(weighted_trees)
    )
    node_rows = (
        (tree_id, node)
        for tree_id, (tree, _) in enumerate(weighted_trees)
        for node in _serialize_nodes(tree, splits, node_stats_fn)
    )
    tables = {
        "treesMetadata": (_TREE_METADATA_SCHEMA, tree_rows),
        "data": (_NODE_DATA_SCHEMA, node_rows),
    }
    for name, (schema_ddl, rows) in tables.items():
        write_parquet(
            create_dataframe(spark, StructType.fromDDL(schema_ddl), rows),
            join_path(model_dir, name),
        )
    return model_class.load(model_dir)


def _java_class_name(model_class: type[Model]) -> str:
    return f"{model_class.__module__}.{model_class.__name__}".replace(
        "pyspark", "org.apache.spark"
    )


def _serialize_nodes(
    tree: Tree, splits: Splits, node_stats_fn: NodeStatsFn
) -> Iterator[tuple]:
    node_splits = tree.split.tolist()
    totals = tree.totals.tolist()
    node_ids, stack = {}, [1]
    while stack:
        node = stack.pop()
        node_ids[node] = len(node_ids)
        stack += [2 * node + 1, 2 * node] if node_splits[node] >= 0 else []
    node_stats = {node: node_stats_fn(totals[node]) for node in node_ids}
    weighted_impurity = {
        node: node_stats[node][1] * totals[node][0] for node in node_ids
    }
    for node, node_id in node_ids.items():
        split_idx = node_splits[node]
        row_count = totals[node][0]
        branch_fields = (-1.0, -1, -1, (-1, [], -1))
        if split_idx >= 0:
            gain = (
                weighted_impurity[node]
                - weighted_impurity[2 * node]
                - weighted_impurity[2 * node + 1]
            ) / row_count
            split_data = (
                int(splits.feature[split_idx]),
                [float(splits.threshold[split_idx])],
                -1,
            )
            branch_fields = (
                max(gain, 0.0),
                node_ids[2 * node],
                node_ids[2 * node + 1],
                split_data,
            )
        yield node_id, *node_stats[node], int(row_count), *branch_fields
