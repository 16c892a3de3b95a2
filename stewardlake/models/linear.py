"""Linear models over hashed categorical features.

Examples have `tokens` such as 'age_group=CHILD', a `label` and a `data_split`. Feature hashing avoids building a
vocabulary and needs no special handling for null or unseen values.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, lit

from stewardlake.schemas import DOUBLE, LONG, TEXT, struct
from stewardlake.session import materialize, temporary_scratch
from stewardlake.sources.store import Store, replace

log = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"

# Single-row metadata table for the current model: its path and its test set metric.
FIT = "fit"
FIT_SCHEMA = struct(
    model_path=TEXT, train_rows=LONG, test_rows=LONG, metric=TEXT, value=DOUBLE
)


def tokens(**features: str) -> Column:
    """Build an array of 'name=value' tokens from SQL expressions. A null value yields just the name."""
    token_exprs = (
        f"concat_ws('=', '{name}', string({expr}))" for name, expr in features.items()
    )
    return F.expr(f"array({', '.join(token_exprs)})")


@dataclass(frozen=True)
class TokenModel(ABC):
    """Base class for models persisted in a store. Subclasses define the estimator and the evaluation metric.

    `shrinkage` is the L2 regularization strength, expressed roughly as a number of rows. It shrinks the coefficients
    of rare tokens towards 0 and has little effect on frequent ones, regardless of dataset size.
    """

    store: Store
    features: int = 1 << 14
    shrinkage: float = 10.0
    iterations: int = 20

    metric: ClassVar[str]
    model_class: ClassVar[type]
    # Fallback estimate for every row when there is no training data.
    uninformed: ClassVar[float | None] = None

    def fit_and_score(self, examples_df: DataFrame) -> DataFrame:
        """Fit and save the model, then add its `estimate` to every row."""
        examples_df = materialize(examples_df)
        return self._score_with(self.fit(examples_df), examples_df)

    def fit(self, df: DataFrame) -> Model | None:
        """Fit on the 'train' split of materialized examples, and save the model with its metric on the 'test' split.

        Returns the reloaded model, or None if there are no training rows.
        """
        spark = self.store.spark
        train_count, test_count = df.select(
            *(count_if(col("data_split") == s) for s in (TRAIN, TEST))
        ).first()
        model_path = None
        if train_count:
            model_path = self.store.new_path("model")
            params = {
                "regParam": self.shrinkage / train_count,
                "maxIter": self.iterations,
                "tol": 1e-4,
            }
            with temporary_scratch(spark):
                train_df = self._hashed(
                    materialize(_weighted_examples(df, TRAIN)), self.features
                )
                self._fit(
                    train_df, weightCol="weight", standardization=False, **params
                ).write().save(model_path)
        model = self._load(model_path)
        value = (
            self._quality(self._score_with(model, _weighted_examples(df, TEST)))
            if model and test_count
            else None
        )

        metadata = [model_path, train_count, test_count, self.metric, value]
        self.store.create({FIT: FIT_SCHEMA})
        metadata_df = spark.range(1, numPartitions=1).select(*map(lit, metadata))
        self.store.commit(replace(FIT, metadata_df.toDF(*FIT_SCHEMA.names)))
        log.info(
            "Model %s learnt from %d rows; on %d test rows its %s is %s", *metadata
        )
        return model

    def score(self, examples_df: DataFrame) -> DataFrame:
        """Add the saved model's `estimate` to a DataFrame with a `tokens` column."""
        return self._score_with(
            self._load(self.quality().first().model_path), examples_df
        )

    def quality(self) -> DataFrame:
        """Return the saved model's metadata and test metric as a single `FIT_SCHEMA` row."""
        return self.store.read(FIT)

    def _load(self, model_path: str | None) -> Model | None:
        return self.model_class.load(model_path) if model_path else None

    def _score_with(self, model: Model | None, examples_df: DataFrame) -> DataFrame:
        if model is None:
            return examples_df.withColumn(
                "estimate", lit(self.uninformed).cast("double")
            )
        predictions_df = model.transform(self._hashed(examples_df, model.numFeatures))
        return predictions_df.select(
            *examples_df.columns, self._estimate().alias("estimate")
        )

    @staticmethod
    def _hashed(df: DataFrame, num_features: int) -> DataFrame:
        return HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ).transform(df)

    @abstractmethod
    def _fit(self, train_df: DataFrame, **params: Any) -> Model:
        """Fit the estimator on the `features`, `label` and `weight` columns."""

    @abstractmethod
    def _estimate(self) -> Column:
        """Derive the estimate from the fitted model's output columns."""

    @abstractmethod
    def _quality(self, test_df: DataFrame) -> float:
        """Compute the evaluation metric from the `estimate`, `label` and `weight` columns."""


class ProbabilityModel(TokenModel):
    """Logistic regression model that predicts the probability that a boolean label is true."""

    metric = "area_under_roc"
    model_class = LogisticRegressionModel
    uninformed = 0.5

    def _fit(self, train_df: DataFrame, **params: Any) -> Model:
        estimator = LogisticRegression(family="binomial", **params)
        return estimator.fit(train_df).setRawPredictionCol("").setPredictionCol("")

    def _estimate(self) -> Column:
        return vector_to_array("probability")[1]

    def _quality(self, test_df: DataFrame) -> float:
        return BinaryClassificationEvaluator(
            rawPredictionCol="estimate", weightCol="weight"
        ).evaluate(test_df)


class PositiveAmountModel(TokenModel):
    """Linear regression on a log-transformed label, which keeps predictions positive and limits outlier influence."""

    metric = "mean_absolute_error"
    model_class = LinearRegressionModel

    def _fit(self, train_df: DataFrame, **params: Any) -> Model:
        estimator = LinearRegression(solver="l-bfgs", **params)
        return estimator.fit(train_df.withColumn("label", F.log("label")))

    def _estimate(self) -> Column:
        return exp("prediction")

    def _quality(self, test_df: DataFrame) -> float:
        return RegressionEvaluator(
            predictionCol="estimate", weightCol="weight", metricName="mae"
        ).evaluate(test_df)


def _weighted_examples(df: DataFrame, split: str) -> DataFrame:
    """Deduplicate the examples in a split, recording each one's row count as `weight`.

    The loss is unchanged, but the cost of each training pass scales with the number of distinct examples.
    """
    grouped = df.filter(col("data_split") == split).groupBy(
        "tokens", col("label").cast("double").alias("label")
    )
    return grouped.agg(count("*").cast("double").alias("weight"))
