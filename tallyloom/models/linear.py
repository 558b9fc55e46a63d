"""Generalised linear models on named numeric and categorical features."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.sources.scratch import cached

# Task completion order adds floating-point noise to a fit. Rounding removes it from the output.
DECIMALS = 6
_PRIOR_WEIGHT = 0.01


@dataclass(frozen=True)
class LinearModel:
    """A model specification whose features are named SQL expressions over the input rows.

    Null numeric features count as 0, and null or unseen categories have no weight of their own.
    Categories are hashed into ``buckets`` weights, so model size doesn't grow with the data.
    ``ridge`` is the L2 penalty: it shrinks each weight towards 0 about as much as that many fully
    informative examples would. Fitting takes fewer than ten iterations, each one pass over the
    training data.
    """

    family: Literal["binomial", "poisson", "gaussian"]
    numbers: Mapping[str, str]
    categories: Mapping[str, str] = field(default_factory=dict)
    ridge: float = 1.0
    buckets: int = 256

    def fit(self, examples: DataFrame, label: str) -> PipelineModel:
        labelled = examples.selectExpr(*self._features(), f"double({label}) AS label")
        encoder = PipelineModel(self._encoders())
        vectors = encoder.transform(labelled).selectExpr(
            "features", "label", "1D AS weight"
        )
        with cached(vectors.union(self._prior(examples.sparkSession))) as encoded:
            regression = GeneralizedLinearRegression(
                family=self.family,
                weightCol="weight",
                regParam=self.ridge / encoded.count(),
            )
            return PipelineModel([*encoder.stages, regression.fit(encoded)])

    def predict(
        self, model: PipelineModel, df: DataFrame, output_col: str
    ) -> DataFrame:
        """Return ``df`` with the model's predicted mean in ``output_col``."""
        predicted = model.transform(df.selectExpr("*", *self._features()))
        return predicted.select(
            *df.columns, F.round("prediction", DECIMALS).alias(output_col)
        )

    def _prior(self, spark: SparkSession) -> DataFrame:
        """Build four low-weight pseudo-observations in which the label and every feature vary.

        They keep the fit defined if the data is empty or has a constant label. They also keep it
        exact, because Spark falls back to an approximate solver if any feature is constant.
        """
        num_features = len(self.numbers) + (self.buckets if self.categories else 0)
        return spark.range(4, numPartitions=1).select(
            array_to_vector(F.expr(f"array_repeat(double(id DIV 2), {num_features})")),
            F.expr("double(id % 2)"),
            F.lit(_PRIOR_WEIGHT),
        )

    def _features(self) -> list[str]:
        return [
            *(
                f"coalesce(double({sql}), 0) AS x_{name}"
                for name, sql in self.numbers.items()
            ),
            *(f"string({sql}) AS x_{name}" for name, sql in self.categories.items()),
        ]

    def _encoders(self) -> list:
        numeric_cols = [f"x_{name}" for name in self.numbers]
        if not self.categories:
            return [VectorAssembler(inputCols=numeric_cols, outputCol="features")]
        categorical_cols = [f"x_{name}" for name in self.categories]
        return [
            FeatureHasher(
                inputCols=categorical_cols, outputCol="hashed", numFeatures=self.buckets
            ),
            VectorAssembler(inputCols=[*numeric_cols, "hashed"], outputCol="features"),
        ]


def save_and_load(model: PipelineModel, path: str) -> PipelineModel:
    """Save a model to a new folder and reload it, so that scoring uses the persisted model."""
    model.save(path)
    return PipelineModel.load(path)
