"""The modelling dataset, split and encoded once and shared by every model fitted to it."""

import math
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrate.functions.labels import CLASSES, is_churned
from stayrate.models.churn_model import ChurnModel
from stayrate.models.encoder import Encoder
from stayrate.models.learners import PRODUCTION_LEARNER, Learner
from stayrate.operators import features, sampling
from stayrate.operators.lookup import Lookup
from stayrate.schema import FEATURES
from stayrate.sources.storage import cached, materialize, new_run_folder
from stayrate.sources.tables import stored

# Training makes many short passes, each with per-task overhead and a per-row cost. To balance them,
# partition count and size both scale with sqrt(row count), until a partition hits the memory limit.
_FIRST_TASK_ROWS = 1_200
_MAX_TASK_ROWS = 1_000_000
# Declaring the label as binary saves each fit a pass to count the classes.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "binary"}}


def cached_training_set(
    df: DataFrame, row_count: int, encoder: Encoder
) -> AbstractContextManager[DataFrame]:
    """Encode ``df`` as ``features, label, churn`` and any ``fold``, cached for a ``with`` block.

    Trees sample rows by position within a partition. Partitioning depends only on ``row_count``
    and each row's ``draw``, so training is reproducible on any cluster, even when a lost
    executor's partitions are re-read from the scratch directory.
    """
    num_partitions = math.ceil(
        max(math.sqrt(row_count / _FIRST_TASK_ROWS), row_count / _MAX_TASK_ROWS)
    )
    encoded_df = encoder.encode(
        df.repartition(num_partitions, "draw").sortWithinPartitions("draw")
    )
    label = is_churned().cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
    passthrough_cols = [name for name in ("churn", "fold") if name in df.columns]
    return cached(materialize(encoded_df.select("features", label, *passthrough_cols)))


@dataclass(frozen=True)
class Study:
    """A modelling dataset with ``split`` and ``fold`` columns, and the encoder all models share."""

    rows: DataFrame
    train_rows: int
    encoder: Encoder
    contract_means: Lookup
    anchor: features.SnapshotAnchor
    rule: sampling.SplitConfig

    @classmethod
    def of_accounts(
        cls,
        accounts: DataFrame,
        price_index: DataFrame,
        split_config: sampling.SplitConfig = sampling.DEFAULT_SPLIT,
        anchor: features.SnapshotAnchor = features.DEFAULT_ANCHOR,
    ) -> "Study":
        """Build a study from raw accounts, whose IDs may be duplicated or missing."""
        contract_means = features.contract_means(accounts)
        features_df = features.with_features(
            accounts, price_index, contract_means, anchor
        )
        return cls._of(features_df, contract_means, split_config, anchor)

    @classmethod
    def of_features(
        cls,
        features_df: DataFrame,
        split_config: sampling.SplitConfig = sampling.DEFAULT_SPLIT,
        anchor: features.SnapshotAnchor = features.DEFAULT_ANCHOR,
    ) -> "Study":
        """Build a study from a full feature table, whose IDs may be duplicated or missing."""
        return cls._of(
            features_df, features.contract_means(features_df), split_config, anchor
        )

    @classmethod
    def _of(
        cls,
        features_df: DataFrame,
        contract_means: Lookup,
        split_config: sampling.SplitConfig,
        anchor: features.SnapshotAnchor,
    ) -> "Study":
        trainable_df = stored(
            features.filter_trainable_rows(features_df),
            new_run_folder(features_df.sparkSession, "model-rows"),
        )
        class_counts = dict(trainable_df.groupBy("churn").count().collect())
        if len(class_counts) < len(CLASSES):
            raise ValueError(
                f"a model needs complete rows of both classes, but got {class_counts}"
            )
        key_cols = ["customer_id", sampling.COPY_NO_COL]
        return cls(
            sampling.assign_split(
                sampling.number_duplicates(trainable_df), split_config, key_cols
            ),
            sum(
                math.ceil(count * split_config.train_share)
                for count in class_counts.values()
            ),
            Encoder.fit(trainable_df),
            contract_means,
            anchor,
            split_config,
        )

    @property
    def holdout(self) -> DataFrame:
        """The holdout feature rows, which are never used for training."""
        return self.rows.filter(F.col("split") == sampling.HOLDOUT).select(
            *FEATURES.names
        )

    def training(self) -> AbstractContextManager[DataFrame]:
        """Return a context manager that caches the encoded training set for reuse across fits."""
        train_df = self.rows.filter(F.col("split") == sampling.TRAIN)
        return cached_training_set(train_df, self.train_rows, self.encoder)

    def fit(self, learner: Learner = PRODUCTION_LEARNER) -> ChurnModel:
        """Fit a model on the full training set and bundle it with the state needed for scoring."""
        with self.training() as train_df:
            return self.fit_to(train_df, learner)

    def fit_to(self, train_df: DataFrame, learner: Learner) -> ChurnModel:
        """Like ``fit``, but on an already encoded training set."""
        classifier = learner.fit(train_df, self.rule.seed)
        return ChurnModel(
            learner.name, classifier, self.encoder, self.contract_means, self.anchor
        )
