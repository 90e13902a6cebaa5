"""Streaming jobs for the login audit trail and failed login alerts."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.database import Database, TableVersion
from gatewright.functions.credentials import PasswordVerifier, password_matches
from gatewright.functions.log_events import is_dated, is_failure
from gatewright.operators.requests import get_distinct_requests
from gatewright.operators.sessions import audit_rows, classify_logins
from gatewright.operators.threats import MIN_FAILURES
from gatewright.plans.staging import materialize
from gatewright.schema import (
    API_REQUESTS,
    BIGINT,
    LOGIN_LOG,
    STRING,
    TIMESTAMP,
    DayPartitioning,
    Field,
    Table,
)
from gatewright.streaming.runner import StreamRun, update_running_totals

ALERT_WINDOW = timedelta(minutes=10)
ALERT_SLIDE = timedelta(minutes=5)

LOGIN_AUDIT = Table(
    "login_audit",
    (Field("request_id", BIGINT, required=True), *LOGIN_LOG.fields),
    unique_keys=(("request_id",), ("id",)),
    layout=LOGIN_LOG.layout,
)
FAILURE_ALERTS = Table(
    "failure_alerts",
    (
        Field("email_tentative", STRING),
        Field("period_start", TIMESTAMP),
        Field("failures", BIGINT),
        Field("last_failure_at", TIMESTAMP),
    ),
    unique_keys=(("email_tentative", "period_start"),),
    layout=DayPartitioning("period_start"),
)
FAILURE_SUBTOTALS = replace(FAILURE_ALERTS, name="failure_subtotals", unique_keys=())


def audit_logins(
    config: StreamRun,
    source_db: Database,
    verifier: PasswordVerifier = password_matches,
) -> DataFrame:
    """Authenticate each incoming login attempt against the users in ``source_db`` and append it to ``LOGIN_AUDIT``.

    Audit IDs continue the sequence of the source login log, so the two tables can be unioned.
    """

    def process_batch(db: Database, batch: DataFrame) -> Database:
        classified_df = classify_logins(
            source_db, get_distinct_requests(batch, "login"), verifier
        )
        audit_df = materialize(audit_rows(db, classified_df, LOGIN_AUDIT))
        return db.append(LOGIN_AUDIT, db.unseen(LOGIN_AUDIT, audit_df))

    attempts_df = config.feed(API_REQUESTS).filter(F.col("operation") == "login")
    initial_db = Database(
        config.spark,
        {LOGIN_AUDIT.name: TableVersion(issued_ids=source_db.issued_ids(LOGIN_LOG))},
    )
    return config.keep_current(
        "login audit", attempts_df, process_batch, initial_db, growing=[LOGIN_AUDIT]
    ).read(LOGIN_AUDIT)


def raise_failure_alerts(
    config: StreamRun,
    window_duration: timedelta = ALERT_WINDOW,
    slide_duration: timedelta = ALERT_SLIDE,
    min_failures: int = MIN_FAILURES,
) -> DataFrame:
    """Maintain ``FAILURE_ALERTS``: one row per email and sliding window with at least ``min_failures`` failures."""
    durations = [
        f"{duration // timedelta(microseconds=1)} microseconds"
        for duration in (window_duration, slide_duration)
    ]

    def process_batch(db: Database, batch: DataFrame) -> Database:
        batch_totals_df = (
            batch.groupBy("email_tentative", F.window("date_heure", *durations))
            .agg(
                F.count("*").alias("failures"),
                F.max("date_heure").alias("last_failure_at"),
            )
            .withColumn("period_start", F.col("window.start"))
            .select(FAILURE_ALERTS.columns)
        )
        agg_exprs = [
            F.sum("failures").alias("failures"),
            F.max("last_failure_at").alias("last_failure_at"),
        ]
        return update_running_totals(
            db,
            FAILURE_SUBTOTALS,
            FAILURE_ALERTS,
            batch_totals_df,
            agg_exprs,
            F.col("failures") >= min_failures,
        )

    failures_df = (
        config.feed(LOGIN_LOG)
        .filter(is_failure() & is_dated())
        .select("email_tentative", "date_heure")
    )
    job = f"alerts at {min_failures} failures in {window_duration}, every {slide_duration}"
    return config.keep_current(
        job, failures_df, process_batch, growing=[FAILURE_SUBTOTALS, FAILURE_ALERTS]
    ).read(FAILURE_ALERTS)
