"""Logistic regression, random forest and gradient boosting learners with their hyperparameters.

Learners of the same type sort from least to most complex, which is used to break ties.
Each learner fits a training DataFrame of ``features, label`` with a given seed.
"""

import math
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark import SparkContext
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrate.models import boosting, forests, mllib
from stayrate.models.trees import scores

Classifier = (
    LogisticRegressionModel | RandomForestClassificationModel | GBTClassificationModel
)

# The array backend preallocates every possible node. Other depths fall back to MLlib.
ARRAY_BACKEND_DEPTHS = range(1, 11)


@dataclass(frozen=True, order=True)
class Logistic:
    """Unregularised logistic regression. Its iterative solver tolerates collinear features."""

    name: ClassVar[str] = "Logistic"

    @property
    def setting(self) -> str:
        """The hyperparameters formatted as a string."""
        return "none"

    def fit(self, train_df: DataFrame, seed: int) -> LogisticRegressionModel:
        """Fit the logistic regression model."""
        return LogisticRegression(family="binomial", regParam=0.0, maxIter=200).fit(
            train_df
        )


@dataclass(frozen=True, order=True)
class Forest:
    """A random forest. Every tree draws its bootstrap sample from all training rows."""

    name: ClassVar[str] = "RandomForest"
    task_histogram_mb: ClassVar[int] = 64

    features_per_split: int
    depth: int = 8
    trees: int = 500

    @classmethod
    def for_width(cls, features: int) -> "Forest":
        """Return the default forest, which considers ``sqrt(features)`` features per split."""
        return cls(math.isqrt(features))

    @property
    def setting(self) -> str:
        """The hyperparameters formatted as a string."""
        return f"mtry={self.features_per_split},depth={self.depth},trees={self.trees}"

    def estimator(self, seed: int) -> RandomForestClassifier:
        """Build the MLlib estimator with these hyperparameters."""
        return RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.depth,
            featureSubsetStrategy=str(self.features_per_split),
            maxMemoryInMB=self.task_histogram_mb,
            seed=seed,
        )

    def fit(self, train_df: DataFrame, seed: int) -> RandomForestClassificationModel:
        """Train all trees together, one level at a time."""
        if self.depth not in ARRAY_BACKEND_DEPTHS:
            return self.estimator(seed).fit(train_df)
        splits = mllib.find_candidate_splits(train_df, seed)
        [[forest]] = forests.train_forests(
            train_df, [F.lit(True)], [splits], [self], seed
        )
        return mllib.to_forest_model(
            train_df.sparkSession, forest, self.estimator(seed)
        )


@dataclass(frozen=True, order=True)
class GradientBoosting:
    """Gradient-boosted trees with log loss."""

    name: ClassVar[str] = "GBM"
    shrinkage: ClassVar[float] = 0.1
    min_leaf_rows: ClassVar[int] = 10
    rows_per_tree: ClassVar[float] = 0.5

    trees: int = 50
    depth: int = 2

    @property
    def setting(self) -> str:
        """The hyperparameters formatted as a string."""
        return f"depth={self.depth},trees={self.trees}"

    def estimator(self, seed: int) -> GBTClassifier:
        """Build the MLlib estimator with these hyperparameters."""
        return GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.shrinkage,
            minInstancesPerNode=self.min_leaf_rows,
            subsamplingRate=self.rows_per_tree,
            seed=seed,
        )

    def fit(self, train_df: DataFrame, seed: int) -> GBTClassificationModel:
        """Train the trees sequentially."""
        if self.depth not in ARRAY_BACKEND_DEPTHS:
            return self.estimator(seed).fit(train_df)
        splits = mllib.find_candidate_splits(train_df, seed)
        [[ensemble]] = boosting.train_boosted_models(
            train_df, [F.lit(True)], [splits], [self], seed
        )
        return mllib.to_gbt_model(train_df.sparkSession, ensemble, self.estimator(seed))


Learner = Logistic | Forest | GradientBoosting

PRODUCTION_LEARNER = GradientBoosting()
CLASSIFIERS = {
    Logistic.name: LogisticRegressionModel,
    Forest.name: RandomForestClassificationModel,
    GradientBoosting.name: GBTClassificationModel,
}


def boosted_grid() -> list[GradientBoosting]:
    """Return the boosting grid: depths 1 to 3 crossed with 50, 100 and 150 trees."""
    return [
        GradientBoosting(num_trees, depth)
        for num_trees in (50, 100, 150)
        for depth in (1, 2, 3)
    ]


def forest_grid(features: int, depth: int = 6) -> list[Forest]:
    """Return forests that consider two, about half, and all of the features at each split.

    Trees that consider more features find good splits earlier, so they need less depth.
    """
    return [
        Forest(subset_size, depth) for subset_size in (2, (features + 2) // 2, features)
    ]


def full_search(features: int) -> list[Learner]:
    """Return the full search grid: thirteen configurations across the three model types."""
    return [Logistic(), *forest_grid(features), *boosted_grid()]


def short_search(features: int) -> list[Learner]:
    """Return a quick search grid: logistic regression and two configurations per tree model."""
    return [
        Logistic(),
        Forest(2),
        Forest.for_width(features),
        GradientBoosting(50),
        GradientBoosting(100),
    ]


def find_covering_learner(learner: Learner, candidates: list[Learner]) -> Learner:
    """Return the candidate to fit for ``learner``; a boosted model contains all shorter ones."""
    if not isinstance(learner, GradientBoosting):
        return learner
    tree_counts = (
        c.trees
        for c in candidates
        if isinstance(c, GradientBoosting) and c.depth == learner.depth
    )
    return replace(learner, trees=max(tree_counts))


def truncate_model(classifier: Classifier, learner: Learner) -> Classifier:
    """Truncate a model fitted for ``find_covering_learner`` to ``learner``'s number of trees."""
    if (
        not isinstance(learner, GradientBoosting)
        or classifier.getNumTrees == learner.trees
    ):
        return classifier
    # MLlib's constructor from trees and weights is public, but has no Python wrapper.
    java_model = classifier._java_obj
    trees = java_model.trees()[: learner.trees]
    weights = java_model.treeWeights()[: learner.trees]
    java_class = (
        SparkContext._jvm.org.apache.spark.ml.classification.GBTClassificationModel
    )
    return GBTClassificationModel(java_class(java_model.uid(), trees, weights))


def predict(classifier: Classifier, encoded_df: DataFrame) -> DataFrame:
    """Replace the ``features`` vector with ``score``, the predicted churn probability."""
    if isinstance(classifier, mllib.ForestModel):
        forest = classifier.grown
        score = scores(
            encoded_df.sparkSession, F.lit(0), [forest.splits], [[forest.scorer()]]
        )[0]
        return encoded_df.select("*", score.alias("score")).drop("features")
    # Disable the other output columns so the model is evaluated and sent to the tasks only once.
    disabled_outputs = {classifier.rawPredictionCol: "", classifier.predictionCol: ""}
    score = vector_to_array("probability")[1].alias("score")
    return (
        classifier.transform(encoded_df, disabled_outputs)
        .select(*encoded_df.columns, score)
        .drop("features")
    )
