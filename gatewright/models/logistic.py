"""Logistic regression on a ``features`` array, shared by the binary classification models."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.plans.staging import materialize

REGULARIZATION = 0.001
MAX_ITERATIONS = 30
TOLERANCE = 1e-4
WEIGHT_DIGITS = 5


def fit(
    examples: DataFrame, features: list[Column], label_col: str
) -> LogisticRegressionModel:
    """Fit a model that predicts the probability that the boolean column ``label_col`` is true.

    One all-zero example per class is added as a prior, so that training still succeeds when the input
    is empty or contains only one class.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        F.lit([0.0] * len(features)), "id"
    )
    labeled_examples = examples.select(
        F.array(*features).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    training_data = materialize(labeled_examples.union(prior)).withColumn(
        "features", array_to_vector("features")
    )
    return LogisticRegression(
        regParam=REGULARIZATION, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    ).fit(training_data)


def probability(model: LogisticRegressionModel, features: list[Column]) -> Column:
    """Return the predicted probability as a native column expression, so that scoring runs in generated code.

    Weights are rounded because their last digits depend on task completion order. This keeps scores
    reproducible across training runs on the same data.
    """
    intercept, *weights = (
        round(float(weight), WEIGHT_DIGITS)
        for weight in (model.intercept, *model.coefficients)
    )
    margin = intercept + sum(
        weight * feature for weight, feature in zip(weights, features, strict=True)
    )
    return 1 / (1 + F.exp(-margin))
