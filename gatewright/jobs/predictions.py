"""Machine learning jobs for scoring, segmentation, recommendations and role mining."""

from collections.abc import Callable
from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from gatewright.models import (
    account_return,
    anomalies,
    failure_risk,
    habits,
    role_mining,
    role_suggestions,
)
from gatewright.plans.staging import materialize
from gatewright.sources.files import resolve_output_dir
from gatewright.sources.snapshots import publish_once, read_snapshot


def login_failure_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = datetime(2024, 1, 10),
    model_dir: str | None = None,
) -> DataFrame:
    """Score the failure risk of each login attempt at or after ``cutoff``.

    Loads the model from ``model_dir`` if given. Otherwise trains it on earlier attempts and saves it as ``model``.
    """
    attempts = materialize(
        failure_risk.build_attempt_history(read_snapshot(spark, data_dir).log)
    )
    model = _load_or_train(
        spark, model_dir, out_dir, lambda: failure_risk.train(attempts, cutoff)
    )
    return failure_risk.score(model, attempts, cutoff)


def account_return_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = datetime(2024, 1, 16),
    model_dir: str | None = None,
) -> DataFrame:
    """Predict which accounts will log in within two weeks of ``cutoff``, to identify those becoming dormant.

    Loads the model from ``model_dir`` if given. Otherwise trains it on earlier logins and saves it as ``model``.
    """
    log = read_snapshot(spark, data_dir).log
    model = _load_or_train(
        spark, model_dir, out_dir, lambda: account_return.train(log, cutoff)
    )
    return account_return.score(model, log, cutoff)


def role_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2023, 12, 1),
    count: int = role_suggestions.NUM_SUGGESTIONS,
) -> DataFrame:
    """Recommend roles for each user from assignments made before ``cutoff``, and flag those assigned since."""
    return role_suggestions.backtest_suggestions(
        read_snapshot(spark, data_dir).role_links, cutoff, count
    )


def login_habit_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    segments: int = habits.NUM_SEGMENTS,
) -> DataFrame:
    """Cluster users by login time, and write each segment's size and mean login profile to ``segments``."""
    segmented = habits.assign_segments(
        habits.compute_login_habits(read_snapshot(spark, data_dir).log), segments
    )
    habits.describe_segments(segmented).write.parquet(
        f"{resolve_output_dir(spark, out_dir)}/segments"
    )
    return segmented.select("utilisateur_id", "logins", "weekend_share", "segment")


def login_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each login is for its user by time, IP and client, to rank possible account takeovers."""
    return anomalies.score_login_anomalies(read_snapshot(spark, data_dir).log)


def propose_smaller_role_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Propose a smaller role catalog that leaves every user's effective permissions unchanged.

    Returns the proposed roles. The proposal is published as a snapshot with a ``retired_roles`` report.
    """
    current = read_snapshot(spark, data_dir)

    def build():
        proposed = role_mining.propose_catalog(current)
        return proposed, {"retired_roles": role_mining.retired_roles(current, proposed)}

    published = publish_once(
        spark, "propose_smaller_role_catalog", [data_dir], out_dir, build
    )
    return role_mining.describe_proposal(current, published.database)


def _load_or_train(
    spark: SparkSession,
    model_dir: str | None,
    out_dir: str | None,
    train: Callable[[], LogisticRegressionModel],
) -> LogisticRegressionModel:
    if model_dir:
        return LogisticRegressionModel.load(str(model_dir))
    model = train()
    model.save(f"{resolve_output_dir(spark, out_dir)}/model")
    return model
