"""Reports on requests rejected by authentication and authorization checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.database import Database
from gatewright.functions.clock import hour_of
from gatewright.functions.outcomes import first_match, has_outcome
from gatewright.functions.text import is_blank
from gatewright.operators.access import is_active, select_user_columns
from gatewright.operators.gates import get_auth_outcomes
from gatewright.operators.requests import needs_session, route
from gatewright.plans.joins import lookup

REJECTED_OUTCOMES = ("missing_token", "invalid_token", "forbidden")


def aggregate_hourly_route_traffic(db: Database, requests: DataFrame) -> DataFrame:
    """Count requests, rejections and distinct callers per clock hour and route."""
    return (
        get_auth_outcomes(db, requests)
        .groupBy(hour_of("ts").alias("hour_start"), route().alias("route"))
        .agg(
            F.count("*").alias("requests"),
            *[
                F.count_if(has_outcome(outcome)).alias(outcome)
                for outcome in REJECTED_OUTCOMES
            ],
            F.count_distinct("caller_id").alias("callers"),
        )
    )


def get_rejected_tokens(db: Database, requests: DataFrame) -> DataFrame:
    """Return one row per rejected token with the rejection reason. The token itself is excluded from the output."""
    token_requests = (
        requests.filter(needs_session() & ~is_blank("token"))
        .select("request_id", "ts", "token")
        .distinct()
    )
    sessions = db.sessions.join(
        token_requests.select("token").distinct(), "token", "left_semi"
    )
    sessions = lookup(
        sessions,
        select_user_columns(db, F.col("actif").alias("user_active")),
        "utilisateur_id",
        "id",
    )
    reason = first_match(
        (F.col("id").isNull(), "unknown"),
        (~is_active(), "revoked"),
        (~is_active("user_active"), "inactive_user"),
        (F.col("date_expiration") <= F.col("ts"), "expired"),
    )
    return (
        lookup(token_requests, sessions, "token", "request_id")
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .groupBy("token", "reason", F.col("id").alias("session_id"), "utilisateur_id")
        .agg(
            F.min("request_id").alias("first_request_id"),
            F.count("*").alias("requests"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .select(
            "first_request_id",
            "reason",
            "session_id",
            "utilisateur_id",
            "requests",
            "first_ts",
            "last_ts",
        )
    )
