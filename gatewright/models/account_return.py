"""Predict whether an account will log in again soon from its login frequency and recency."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.functions.clock import (
    SECONDS_PER_DAY,
    timestamp_literal,
    seconds_between,
)
from gatewright.functions.log_events import is_login
from gatewright.models import logistic

HORIZON = timedelta(days=14)
RECENT_DAYS = (7, 14, 28)


def build_account_features(
    log: DataFrame, cutoff: datetime, horizon: timedelta = HORIZON
) -> DataFrame:
    """Build login features as of ``cutoff`` for each user with an earlier login.

    The ``came_back`` label is true if the user logged in again within ``horizon`` of the cutoff.
    """
    before_cutoff = F.col("date_heure") < timestamp_literal(cutoff)
    days_ago = F.when(
        before_cutoff,
        seconds_between(F.col("date_heure"), timestamp_literal(cutoff))
        / SECONDS_PER_DAY,
    )
    return (
        log.filter(
            is_login() & (F.col("date_heure") < timestamp_literal(cutoff + horizon))
        )
        .groupBy("utilisateur_id")
        .agg(
            F.count_if(before_cutoff).alias("past_logins"),
            F.max(~before_cutoff).alias("came_back"),
            F.min(days_ago).alias("idle_days"),
            F.max(days_ago).alias("known_days"),
            *[
                F.count_if(days_ago < days).alias(f"logins_{days}d")
                for days in RECENT_DAYS
            ],
        )
        .filter(F.col("past_logins") > 0)
    )


def train(
    log: DataFrame, cutoff: datetime, horizon: timedelta = HORIZON
) -> LogisticRegressionModel:
    """Fit the model with labels from the last full horizon before ``cutoff`` to avoid leaking future data."""
    return logistic.fit(
        build_account_features(log, cutoff - horizon, horizon),
        _build_feature_columns(),
        "came_back",
    )


def score(
    model: LogisticRegressionModel,
    log: DataFrame,
    cutoff: datetime,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Return each account's probability (``chance``) of returning after ``cutoff`` and the outcome observed so far."""
    probability = logistic.probability(model, _build_feature_columns()).alias("chance")
    return build_account_features(log, cutoff, horizon).select(
        "utilisateur_id", "past_logins", "came_back", probability
    )


def _build_feature_columns() -> list[Column]:
    # The historical login rate times idle days gives the expected number of logins since the account was last active.
    login_rate = (F.col("past_logins") - 1) / (
        F.col("known_days") - F.col("idle_days") + 1
    )
    count_columns = [
        "past_logins",
        "idle_days",
        "known_days",
        *[f"logins_{days}d" for days in RECENT_DAYS],
    ]
    return [
        F.log1p(login_rate * F.col("idle_days")),
        *[F.log1p(column) for column in count_columns],
    ]
