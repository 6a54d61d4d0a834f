"""A fitted churn model bundled with the training-time state needed for scoring."""

import datetime as dt
import json
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrate.functions.labels import predicted_label
from stayrate.models.encoder import Encoder
from stayrate.models.learners import CLASSIFIERS, Classifier, predict
from stayrate.operators.features import SnapshotAnchor, with_features
from stayrate.operators.lookup import Lookup
from stayrate.schema import DOUBLE, INT, TEXT, build_schema
from stayrate.sources import storage
from stayrate.sources.tables import create_dataframe, read_parquet, write_parquet

_VERSION_PREFIX = "version-"
_MEANS_SCHEMA = build_schema(contract=TEXT, avg_contract_monthly=DOUBLE)
_IMPORTANCE_SCHEMA = build_schema(importance_rank=INT, feature=TEXT, importance=DOUBLE)


@dataclass(frozen=True)
class ChurnModel:
    """A classifier with the category levels, contract means and anchor month it was trained on.

    Freezing these at training time ensures that an account's score depends only on that account,
    not on the other rows in the scoring batch.
    """

    name: str
    classifier: Classifier
    encoder: Encoder
    contract_means: Lookup
    anchor: SnapshotAnchor

    def score_features(self, features: DataFrame) -> DataFrame:
        """Add ``scored``, ``churn_risk_score`` and ``predicted_churn`` to feature rows.

        Rows with a null predictor or a level unseen in training are kept, with a null score.
        """
        encoded = self.encoder.encode(
            features.withColumn("scored", self.encoder.accepts())
        )
        return (
            predict(self.classifier, encoded)
            .withColumn("churn_risk_score", F.when(F.col("scored"), F.col("score")))
            .withColumn("predicted_churn", predicted_label("churn_risk_score"))
            .drop("score")
        )

    def score_accounts(self, accounts: DataFrame, price_index: DataFrame) -> DataFrame:
        """Apply the training-time feature engineering to raw accounts and score them."""
        features = with_features(
            accounts, price_index, self.contract_means, self.anchor
        )
        return self.score_features(features)

    def top_features(self, limit: int = 10) -> DataFrame:
        """Return a tree model's most important features, ranked by share of split gain."""
        importances = self.classifier.featureImportances.toArray().tolist()
        ranked = sorted(
            zip(self.encoder.feature_names, importances), key=lambda f: (-f[1], f[0])
        )
        rows = [
            (rank, *feature) for rank, feature in enumerate(ranked[:limit], start=1)
        ]
        return create_dataframe(
            self.contract_means.table.sparkSession, _IMPORTANCE_SCHEMA, rows
        )

    def save(self, path: str) -> None:
        """Save a new version under ``path``. Readers see it only after it is committed."""
        spark = self.contract_means.table.sparkSession
        version = (
            max(storage.list_committed_numbers(spark, path, _VERSION_PREFIX), default=0)
            + 1
        )
        version_dir = storage.join_path(path, f"{_VERSION_PREFIX}{version}")
        metadata = {
            "name": self.name,
            "levels": self.encoder.levels,
            "anchor_month": self.anchor.month.isoformat(),
            "anchor_index_level": str(self.anchor.index_level),
        }
        self.classifier.write().overwrite().save(
            storage.join_path(version_dir, "classifier")
        )
        write_parquet(
            self.contract_means.table, storage.join_path(version_dir, "contract_means")
        )
        storage.write_text(
            spark, storage.join_path(version_dir, "model.json"), json.dumps(metadata)
        )
        storage.mark_committed(spark, version_dir)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnModel":
        """Load the latest committed version under ``path``."""
        versions = storage.list_committed_numbers(spark, path, _VERSION_PREFIX)
        if not versions:
            raise FileNotFoundError(f"no saved model at {path}")
        version_dir = storage.join_path(path, f"{_VERSION_PREFIX}{versions[-1]}")
        metadata = json.loads(
            storage.read_text(spark, storage.join_path(version_dir, "model.json"))
        )
        means = read_parquet(
            spark, _MEANS_SCHEMA, storage.join_path(version_dir, "contract_means")
        )
        return cls(
            metadata["name"],
            CLASSIFIERS[metadata["name"]].load(
                storage.join_path(version_dir, "classifier")
            ),
            Encoder(metadata["levels"]),
            Lookup.of(means, "contract"),
            SnapshotAnchor(
                dt.date.fromisoformat(metadata["anchor_month"]),
                Decimal(metadata["anchor_index_level"]),
            ),
        )
