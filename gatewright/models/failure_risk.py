"""Predict whether a login attempt will fail from the history of its email and IP address."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.functions import log_events as events
from gatewright.functions.clock import timestamp_literal, seconds_between
from gatewright.models import logistic
from gatewright.plans.ordered import RunningLast, RunningSum, with_running_aggregates

TRACKED_COLUMNS = ("email_tentative", "adresse_ip")
# The previous attempt's weight decays exponentially, with a half-life of about seven minutes.
RECENCY_SECONDS = 600


def build_attempt_history(log: DataFrame) -> DataFrame:
    """Return timestamped attempts with a ``failed`` label and point-in-time history for each of ``TRACKED_COLUMNS``.

    Each attempt is exploded into a query row and a fact row, and facts sort after all queries with the same timestamp.
    This prevents label leakage: an attempt's history excludes its own outcome and those of simultaneous attempts.
    """
    attempts = log.filter(
        events.is_dated()
        & (events.is_failure() | events.succeeded_with(events.LOGGED_IN))
    )
    timeline = attempts.select(
        "id",
        "date_heure",
        *[
            F.when(F.col(column).isNotNull(), F.xxhash64(column)).alias(column)
            for column in TRACKED_COLUMNS
        ],
        events.is_failure().alias("failed"),
        F.explode(F.lit([False, True])).alias("is_fact"),
    )
    for column in TRACKED_COLUMNS:
        is_valid_fact = F.col("is_fact") & F.col(column).isNotNull()
        running_aggs = {
            f"{column}_attempts": RunningSum(is_valid_fact.cast("int")),
            f"{column}_failures": RunningSum(
                (is_valid_fact & F.col("failed")).cast("int")
            ),
            f"{column}_previous": RunningLast(
                F.when(is_valid_fact, F.struct("date_heure", "failed"))
            ),
        }
        timeline = with_running_aggregates(
            timeline, [column], ["date_heure", "is_fact", "id"], **running_aggs
        ).drop(column)
    return timeline.filter(~F.col("is_fact")).drop("is_fact")


def train(attempts: DataFrame, cutoff: datetime) -> LogisticRegressionModel:
    """Fit the model on the attempts from ``build_attempt_history`` that occurred before ``cutoff``."""
    return logistic.fit(
        attempts.filter(F.col("date_heure") < timestamp_literal(cutoff)),
        _build_feature_columns(),
        "failed",
    )


def score(
    model: LogisticRegressionModel, attempts: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the failure probability (``risk``) of attempts from ``build_attempt_history`` at or after ``cutoff``."""
    risk = logistic.probability(model, _build_feature_columns()).alias("risk")
    return attempts.filter(F.col("date_heure") >= timestamp_literal(cutoff)).select(
        "id", "failed", risk
    )


def _build_feature_columns() -> list[Column]:
    features = []
    for column in TRACKED_COLUMNS:
        n_attempts, n_failures, previous = (
            F.col(f"{column}_{name}") for name in ("attempts", "failures", "previous")
        )
        recency = F.exp(
            -seconds_between(previous["date_heure"], F.col("date_heure"))
            / RECENCY_SECONDS
        )
        previous_failed = previous["failed"].cast("double")
        features += [
            F.log1p(n_failures),
            F.log1p(n_attempts - n_failures),
            (n_attempts == 0).cast("double"),
            (n_attempts == n_failures).cast("double"),
            *[
                F.coalesce(value, F.lit(0.0))
                for value in (previous_failed, recency, previous_failed * recency)
            ],
        ]
    return features
