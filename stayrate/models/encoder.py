"""Encode an account's predictors as a feature vector for the classifiers."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrate.operators.categories import count_levels
from stayrate.schema import NUMERIC_PREDICTORS, TEXT_PREDICTORS

MAX_DENSE_DUMMIES = 64


@dataclass(frozen=True)
class Encoder:
    """Passes numeric predictors through and one-hot encodes the rest, dropping each first level.

    Up to ``MAX_DENSE_DUMMIES`` dummy variables are computed with equality comparisons. Beyond that,
    levels are looked up in a hash table and encoded sparsely, so the per-row cost does not depend
    on cardinality.
    """

    levels: dict[str, list[str]]

    @classmethod
    def fit(cls, rows: DataFrame) -> "Encoder":
        """Collect the sorted levels of each text predictor. The label is not used."""
        levels = {name: [] for name in TEXT_PREDICTORS}
        for name, level, _ in sorted(count_levels(rows, TEXT_PREDICTORS).collect()):
            levels[name].append(level)
        return cls(levels)

    @property
    def feature_names(self) -> list[str]:
        """Feature names in vector order: a column name, or ``column=level`` for a dummy."""
        return [*NUMERIC_PREDICTORS, *self._dummies]

    def accepts(self) -> Column:
        """Return a predicate that is true for rows with no null predictors or unseen levels."""
        not_null = (F.isnotnull(name) for name in NUMERIC_PREDICTORS)
        is_known = (
            F.col(name).isin(levels).eqNullSafe(True)
            for name, levels in self.levels.items()
        )
        return F.least(*not_null, *is_known)

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add ``features``, encoding null numeric values as 0 and unseen levels as the first level."""
        numeric_cols = [
            F.expr(f"coalesce(double({name}), 0D)") for name in NUMERIC_PREDICTORS
        ]
        assemble = (
            self._dense if len(self._dummies) <= MAX_DENSE_DUMMIES else self._sparse
        )
        return assemble(rows, numeric_cols).withMetadata(
            "features", _vector_size_metadata(len(self.feature_names))
        )

    def _dense(self, rows: DataFrame, numeric_cols: list[Column]) -> DataFrame:
        dummies = (
            F.col(name).eqNullSafe(level).cast("double")
            for name, levels in self.levels.items()
            for level in levels[1:]
        )
        return rows.withColumn(
            "features", array_to_vector(F.array(*numeric_cols, *dummies))
        )

    def _sparse(self, rows: DataFrame, numeric_cols: list[Column]) -> DataFrame:
        level_exprs = (f"coalesce('{name}=' || {name}, '')" for name in TEXT_PREDICTORS)
        encoded = rows.select(
            "*",
            array_to_vector(F.array(*numeric_cols)).alias("_numbers"),
            F.array(*map(F.expr, level_exprs)).alias("_levels"),
        ).withMetadata("_numbers", _vector_size_metadata(len(NUMERIC_PREDICTORS)))
        encoded = self._vectorizer.transform(encoded)
        input_cols = ["_numbers", "_dummies"]
        assembled = VectorAssembler(
            inputCols=input_cols, outputCol="features"
        ).transform(encoded)
        return assembled.drop("_levels", *input_cols)

    @cached_property
    def _dummies(self) -> list[str]:
        return [
            f"{name}={level}"
            for name, levels in self.levels.items()
            for level in levels[1:]
        ]

    @cached_property
    def _vectorizer(self) -> CountVectorizerModel:
        return CountVectorizerModel.from_vocabulary(
            self._dummies, "_levels", "_dummies"
        )


def _vector_size_metadata(size: int) -> dict:
    """Return size-only MLlib vector metadata, to avoid sending per-feature attributes to tasks."""
    return {"ml_attr": {"num_attrs": size}}
