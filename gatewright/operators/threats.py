"""Detect brute-force attacks, password spraying and suspicious logins in the login log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatewright.functions import log_events as events
from gatewright.functions.clock import (
    timestamp_literal,
    interval_literal,
    hour_of,
    seconds_between,
)
from gatewright.functions.documents import empty_array_if_null
from gatewright.operators.activity import LOG_ORDER
from gatewright.plans.joins import lookup
from gatewright.plans.ordered import RunningLast, RunningSum, with_running_aggregates
from gatewright.plans.staging import materialize

BURST_GAP = timedelta(minutes=5)
MIN_FAILURES = 5
MIN_SPRAYED_EMAILS = 10


def detect_brute_force_bursts(
    log: DataFrame, gap: timedelta = BURST_GAP, min_failures: int = MIN_FAILURES
) -> DataFrame:
    """Find bursts of at least ``min_failures`` failed logins for one email, each within ``gap`` of the previous one.

    Failures in the same time bucket of length ``gap`` always belong to one burst. They are pre-aggregated per bucket
    and only the buckets are sorted, so the sort scales with the time range rather than the attack volume.
    """
    if gap < timedelta(seconds=1):
        raise ValueError("gap must be at least one second.")
    elapsed_seconds = seconds_between(
        timestamp_literal(datetime.min), F.col("date_heure")
    )
    time_bucket = F.call_function(
        "div", elapsed_seconds, F.lit(int(gap.total_seconds()))
    ).alias("slot")
    failure_counts = materialize(
        log.filter(events.is_failure() & events.is_dated())
        .groupBy("email_tentative", time_bucket, "adresse_ip")
        .agg(
            F.min("date_heure").alias("first"),
            F.max("date_heure").alias("last"),
            F.count("*").alias("failures"),
        )
    )

    email_window = Window.partitionBy("email_tentative").orderBy("slot")
    burst_window = Window.partitionBy("email_tentative", "started_at")
    continues_burst = F.coalesce(
        F.col("first") - F.lag("last").over(email_window) <= interval_literal(gap),
        F.lit(False),
    )
    burst_buckets = materialize(
        failure_counts.groupBy("email_tentative", "slot")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("failures").alias("failures"),
        )
        .withColumn("started_at", F.when(~continues_burst, F.col("first")))
        .withColumn("started_at", F.max("started_at").over(email_window))
        .withColumns(
            {
                "ended_at": F.max("last").over(burst_window),
                "failures": F.sum("failures").over(burst_window),
            }
        )
        .filter(F.col("failures") >= min_failures)
    )
    source_ips = failure_counts.select("email_tentative", "slot", "adresse_ip")
    return (
        lookup(
            source_ips,
            burst_buckets,
            ["email_tentative", "slot"],
            "adresse_ip",
            "inner",
        )
        .groupBy("email_tentative", "started_at", "ended_at", "failures")
        .agg(F.count_distinct("adresse_ip").alias("addresses"))
    )


def detect_success_after_failures(
    log: DataFrame, min_failures: int = MIN_FAILURES
) -> DataFrame:
    """Find successful logins preceded by at least ``min_failures`` failures since the user's previous login."""
    attempts = log.filter(
        events.is_login() | (events.is_failure() & events.is_user_event())
    )
    attempts = attempts.select("utilisateur_id", *LOG_ORDER, "adresse_ip", "succes")
    # The count of earlier successful logins groups each login with the failures leading up to it.
    runs = with_running_aggregates(
        attempts,
        ["utilisateur_id"],
        LOG_ORDER,
        run=RunningSum(F.col("succes").cast("int")),
    )
    runs_by_ip = runs.groupBy("utilisateur_id", "run", "adresse_ip").agg(
        F.max(F.when(F.col("succes"), F.col("id"))).alias("id"),
        F.max(F.when(F.col("succes"), F.col("date_heure"))).alias("login_at"),
        F.count_if(events.is_failure()).alias("failures"),
        F.min(F.when(events.is_failure(), F.col("date_heure"))).alias(
            "first_failure_at"
        ),
    )
    ip_failed_then_succeeded = (
        F.col("adresse_ip").isNotNull()
        & F.col("id").isNotNull()
        & (F.col("failures") > 0)
    )
    return (
        runs_by_ip.groupBy("utilisateur_id", "run")
        .agg(
            F.max("id").alias("id"),
            F.max("login_at").alias("date_heure"),
            F.sum("failures").alias("failures"),
            F.min("first_failure_at").alias("first_failure_at"),
            F.max(ip_failed_then_succeeded).alias("same_address"),
        )
        .filter(F.col("id").isNotNull() & (F.col("failures") >= min_failures))
        .select(
            "id",
            "utilisateur_id",
            "date_heure",
            "failures",
            "first_failure_at",
            "same_address",
        )
    )


def detect_password_spray_hours(
    log: DataFrame, min_emails: int = MIN_SPRAYED_EMAILS
) -> DataFrame:
    """Find (IP address, clock hour) pairs with failed logins for at least ``min_emails`` distinct emails."""
    return (
        _with_address_and_hour(log.filter(events.is_failure()))
        .groupBy("adresse_ip", "hour_start", "email_tentative")
        .agg(
            F.count("*").alias("failures"),
            F.max(events.failed_with(events.UNKNOWN_EMAIL)).alias("unknown"),
        )
        .groupBy("adresse_ip", "hour_start")
        .agg(
            F.sum("failures").alias("failures"),
            F.count("*").alias("failed_emails"),
            F.count_if("unknown").alias("unknown_emails"),
        )
        .filter(F.col("failed_emails") >= min_emails)
    )


def detect_password_spray_sources(
    log: DataFrame, min_emails: int = MIN_SPRAYED_EMAILS
) -> DataFrame:
    """Enrich ``detect_password_spray_hours`` with the accounts accessed from the same IP address in the same hour."""
    join_keys = ["adresse_ip", "hour_start"]
    spray_hours = materialize(detect_password_spray_hours(log, min_emails))
    logins = _with_address_and_hour(log.filter(events.is_login())).select(
        *join_keys, "utilisateur_id", "id"
    )
    accessed_accounts = (
        lookup(logins, spray_hours, join_keys, "id", "left_semi")
        .groupBy(join_keys)
        .agg(F.sort_array(F.collect_set("utilisateur_id")).alias("entered_user_ids"))
    )
    return spray_hours.join(accessed_accounts, join_keys, "left").withColumn(
        "entered_user_ids", empty_array_if_null("entered_user_ids")
    )


def detect_new_device_logins(log: DataFrame) -> DataFrame:
    """Find logins where both the IP address and the user agent are new for the user.

    A user's first login is not flagged, and logins with the same timestamp are not compared with each other.
    """
    login_keys = ["utilisateur_id", "date_heure"]
    logins = log.filter(
        events.is_login()
        & F.col("adresse_ip").isNotNull()
        & F.col("user_agent").isNotNull()
    )
    logins = logins.select("id", *login_keys, "adresse_ip", "user_agent")

    def get_first_seen(column: str) -> DataFrame:
        return logins.groupBy("utilisateur_id", column).agg(
            F.min("date_heure").alias("date_heure")
        )

    repeat_logins = with_running_aggregates(
        logins.select(login_keys).distinct(),
        ["utilisateur_id"],
        ["date_heure"],
        previous_login_at=RunningLast(F.col("date_heure")),
    ).filter(F.col("previous_login_at").isNotNull())
    new_ips = lookup(
        materialize(get_first_seen("adresse_ip")),
        repeat_logins,
        login_keys,
        "adresse_ip",
        "inner",
    )
    new_user_agents = lookup(
        logins,
        get_first_seen("user_agent"),
        [*login_keys, "user_agent"],
        "id",
        "left_semi",
    )
    flagged_logins = lookup(
        materialize(new_user_agents),
        new_ips,
        [*login_keys, "adresse_ip"],
        "id",
        "inner",
    )
    return flagged_logins.select(*logins.columns, "previous_login_at")


def _with_address_and_hour(log: DataFrame) -> DataFrame:
    filtered_log = log.filter(F.col("adresse_ip").isNotNull() & events.is_dated())
    return filtered_log.withColumn("hour_start", hour_of("date_heure"))
