"""Training, persistence and evaluation of linear models with numeric and categorical features."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    exp,
    lit,
    try_divide,
    when,
)

from tracemill.functions.numbers import total
from tracemill.models.names import (
    effect_column,
    fit_target_encoding,
    apply_target_encoding,
)
from tracemill.operators.keyed import create_literal_df
from tracemill.operators.ranks import mean_from_ranks, mean_rank, compute_value_ranks
from tracemill.scratch import materialize_and_measure, new_scratch_path
from tracemill.sources.logs import Trace
from tracemill.sources.schemas import LogSchema
from tracemill.sources.sinks import claim_output, is_write_complete, write_result

logger = logging.getLogger(__name__)

_INTERCEPT = "intercept"
_WEIGHTS_SCHEMA = "feature string, weight double"


class LinearModel(ABC):
    """Base class for linear models. Subclasses build the examples; this class runs training and evaluation."""

    logs: Sequence[LogSchema]
    reported: Sequence[str]
    numbers: Sequence[str] = ()
    names: Sequence[str] = ()

    # L2 regularization strength as a pseudo-count; divided by the training set size to get regParam.
    shrinkage = 1.0

    def __init__(self):
        self.weights = dict.fromkeys([*self._features, _INTERCEPT], 0.0)
        self.effects: DataFrame | None = None

    @abstractmethod
    def examples(self, *logs: DataFrame) -> DataFrame:
        """Build features, ``label`` and ``held_out``. A null ``held_out`` excludes a row from both train and test."""

    @abstractmethod
    def estimator(self) -> Estimator:
        """Return the MLlib estimator."""

    @abstractmethod
    def prediction(self, raw_prediction: Column) -> Column:
        """Convert the weighted sum of the features into the aliased prediction column."""

    @abstractmethod
    def quality(self, predictions: DataFrame) -> DataFrame:
        """Return one row of evaluation metrics for the held-out predictions."""

    @classmethod
    def load(cls, spark: SparkSession, output_path: str) -> "LinearModel":
        """Load the model that ``train`` saved under ``output_path``."""
        model = cls()
        model._read(spark, f"{output_path}/model")
        return model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the prediction column to a DataFrame of features. An unfitted model uses a raw prediction of 0."""
        if not any(self.weights.values()):
            return df.select("*", self.prediction(lit(0.0)))
        terms = (self.weights[name] * coalesce(name, lit(0)) for name in self._features)
        raw_prediction = sum(terms) + self.weights[_INTERCEPT]
        return apply_target_encoding(df, self.effects, self.names).select(
            *df.columns, self.prediction(raw_prediction)
        )

    def train(self, spark: SparkSession, trace_dir: str, output_path: str) -> DataFrame:
        """Fit on a trace and return the held-out predictions.

        Writes ``model``, ``predictions`` and ``quality``. Rerunning after an interruption writes only missing outputs.
        """
        is_train = ~col("held_out")
        examples, train_stats = materialize_and_measure(
            self.examples(*map(Trace(spark, trace_dir).read, self.logs)),
            size=count_if(is_train),
            mean_label=avg(when(is_train, col("label"))),
        )
        claim_output(
            spark, output_path, type(self).__name__, trace_dir, train_stats["size"]
        )
        if not is_write_complete(spark, f"{output_path}/model/weights"):
            self._fit(examples.filter(is_train), f"{output_path}/model", **train_stats)
        self._read(spark, f"{output_path}/model")

        predictions = self.predict(examples.filter("held_out"))
        predictions = write_result(
            predictions.select(*self.reported),
            f"{output_path}/predictions",
            resume=True,
        )
        write_result(self.quality(predictions), f"{output_path}/quality", resume=True)
        return predictions

    @classmethod
    def from_scratch(cls, spark: SparkSession, trace_dir: str) -> DataFrame:
        """Train in a new scratch directory and return the held-out predictions."""
        return cls().train(spark, trace_dir, new_scratch_path(spark, "training"))

    @property
    def _features(self) -> list[str]:
        return [*self.numbers, *map(effect_column, self.names)]

    def _read(self, spark: SparkSession, model_path: str) -> None:
        self.weights = dict(
            spark.read.schema(_WEIGHTS_SCHEMA)
            .parquet(f"{model_path}/weights")
            .collect()
        )
        self.effects = (
            spark.read.parquet(f"{model_path}/effects") if self.names else None
        )

    def _fit(
        self, train_df: DataFrame, model_path: str, size: int, mean_label: float | None
    ) -> None:
        deviation = col("label") - (mean_label or 0.0)
        encodings = None
        weights = [0.0] * len(self.weights)
        if self.names:
            encodings = write_result(
                fit_target_encoding(train_df, self.names, deviation),
                f"{model_path}/effects",
                resume=True,
            )
        if size:
            encoded = apply_target_encoding(
                train_df, encodings, self.names, deviation
            ).fillna(0, self._features)
            vectors = VectorAssembler(
                inputCols=self._features, outputCol="features"
            ).transform(encoded)
            model = (
                self.estimator()
                .setRegParam(self.shrinkage / size)
                .setStandardization(False)
                .fit(vectors)
            )
            weights = [*model.coefficients.toArray().tolist(), model.intercept]
        else:
            logger.warning(
                "%s has nothing to train on and predicts a neutral value",
                type(self).__name__,
            )
        weights_df = create_literal_df(
            train_df.sparkSession,
            zip([*self._features, _INTERCEPT], weights),
            _WEIGHTS_SCHEMA,
        )
        write_result(weights_df, f"{model_path}/weights", resume=True)


class Classifier(LinearModel):
    """Logistic regression on a binary ``label``; ``score`` is the probability of the positive class."""

    def estimator(self):
        return LogisticRegression(family="binomial", tol=1e-3)

    def prediction(self, raw_prediction):
        return (1 / (1 + exp(-raw_prediction))).alias("score")

    def quality(self, predictions):
        """Compute the exact ROC AUC from the rank sum of the positives, along with calibration metrics."""
        example_count = total("occurrences")
        positive_count = total("positives")
        mann_whitney_u = F.sum(mean_rank() * col("positives")) - positive_count * (
            (positive_count + 1) / 2
        )
        return compute_value_ranks(
            predictions, [], "score", positives=F.sum("label")
        ).agg(
            example_count.alias("examples"),
            try_divide(
                mann_whitney_u,
                positive_count.cast("double") * (example_count - positive_count),
            ).alias("area_under_roc"),
            try_divide(positive_count, example_count).alias("mean_label"),
            mean_from_ranks("score").alias("mean_score"),
        )


class Regressor(LinearModel):
    """Ridge regression on a numeric ``label``."""

    def estimator(self):
        return LinearRegression(solver="normal")
