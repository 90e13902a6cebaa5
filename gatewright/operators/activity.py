"""Reports on the login log: history, daily counts, active users and session durations."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewright.functions import log_events as events
from gatewright.functions.clock import (
    day_of,
    interval_literal,
    seconds_between,
    week_of,
)
from gatewright.operators.sessions import SESSION_LIFETIME
from gatewright.plans.joins import lookup
from gatewright.plans.ordered import RunningLast, top_n_per_key, with_running_aggregates
from gatewright.schema import LOGIN_LOG

HISTORY_DEPTH = 50
ROLLING_DAYS = (1, 7, 30)
LOG_ORDER = ["date_heure", "id"]


def get_login_history(log: DataFrame, limit: int = HISTORY_DEPTH) -> DataFrame:
    """Return each user's latest ``limit`` log rows, including failures and logouts. Null timestamps sort first."""
    newest_first = [F.desc_nulls_first("date_heure"), F.desc("id")]
    history = top_n_per_key(
        log.filter(F.col("utilisateur_id").isNotNull()),
        ["utilisateur_id"],
        newest_first,
        limit,
    )
    return history.select(*LOGIN_LOG.columns[:2], "position", *LOGIN_LOG.columns[2:])


def daily_failures(log: DataFrame) -> DataFrame:
    """Count failed attempts per day, omitting days without failures."""
    failures = log.filter(events.is_failure() & events.is_dated())
    return failures.groupBy(day_of("date_heure").alias("jour")).agg(
        F.count("*").alias("tentatives_echouees")
    )


def count_daily_outcomes(log: DataFrame) -> DataFrame:
    """Count daily logins, logouts and failures by cause, and compute the failure rate."""
    outcome_conditions = {
        "logins": events.succeeded_with(events.LOGGED_IN),
        "logouts": events.succeeded_with(events.LOGGED_OUT),
        "failures": events.is_failure(),
        "bad_password": events.failed_with(events.BAD_PASSWORD),
        "inactive": events.failed_with(events.INACTIVE_ACCOUNT),
        "unknown_email": events.failed_with(events.UNKNOWN_EMAIL),
    }
    return (
        log.filter(events.is_dated())
        .groupBy(day_of("date_heure").alias("jour"))
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in outcome_conditions.items()
            ]
        )
        .withColumn(
            "failure_rate",
            F.try_divide("failures", F.col("failures") + F.col("logins")),
        )
    )


def count_rolling_active_users(
    log: DataFrame, window_days: tuple[int, ...] = ROLLING_DAYS
) -> DataFrame:
    """For each day with a login, compute the exact number of distinct users who logged in over each trailing window.

    Each user is attributed to their latest active day until their next one. This turns the distinct
    counts into sums, so only pre-aggregated rows are exploded over the following days.
    """
    max_window_days = max(window_days)
    active_days = log.filter(events.is_login()).select(
        "utilisateur_id", day_of("date_heure").alias("day")
    )
    next_active_day = F.lead("day").over(
        Window.partitionBy("utilisateur_id").orderBy("day")
    )
    counts_by_age = (
        active_days.distinct()
        .withColumn(
            "stands",
            F.least(F.datediff(next_active_day, "day"), F.lit(max_window_days)),
        )
        .groupBy("day", "stands")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("stands") - 1)))
    )
    user_counts = [
        F.sum(F.when(F.col("age") < days, F.col("count"))).alias(f"users_{days}d")
        for days in window_days
    ]
    daily_counts = counts_by_age.groupBy(F.date_add("day", "age").alias("jour")).agg(
        F.min("age").alias("age"), *user_counts
    )
    return daily_counts.filter(F.col("age") == 0).drop("age")


def compute_cohort_retention(users: DataFrame, log: DataFrame) -> DataFrame:
    """Compute the share of each weekly sign-up cohort that logs in during each week since sign-up."""
    cohorts = users.filter(F.col("date_creation").isNotNull()).select(
        F.col("id").alias("utilisateur_id"),
        week_of("date_creation").alias("cohort_week"),
    )
    cohort_sizes = cohorts.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    weekly_active_users = (
        log.filter(events.is_login())
        .select("utilisateur_id", week_of("date_heure").alias("week"))
        .distinct()
        .join(cohorts, "utilisateur_id")
        .filter(F.col("week") >= F.col("cohort_week"))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number"),
        )
        .agg(F.count("*").alias("active_users"))
    )
    retention = (F.col("active_users") / F.col("cohort_size")).alias("retention")
    return weekly_active_users.join(cohort_sizes, "cohort_week").select(
        "cohort_week", "week_number", "cohort_size", "active_users", retention
    )


def compute_login_durations(
    log: DataFrame, max_duration: timedelta = SESSION_LIFETIME
) -> DataFrame:
    """Return each logout, paired with the immediately preceding login if the gap is less than ``max_duration``."""
    is_logout = events.succeeded_with(events.LOGGED_OUT)
    session_events = log.filter(
        events.is_login() | (is_logout & events.is_user_event())
    ).select("utilisateur_id", *LOG_ORDER, is_logout.alias("is_logout"))
    session_events = with_running_aggregates(
        session_events,
        ["utilisateur_id"],
        LOG_ORDER,
        before=RunningLast(F.struct(*LOG_ORDER, "is_logout")),
    )
    login_at = F.col("before.date_heure")
    logout_at = F.col("date_heure")
    has_matching_login = ~F.col("before.is_logout") & (
        logout_at - login_at < interval_literal(max_duration)
    )
    return session_events.filter("is_logout").select(
        F.col("id").alias("logout_id"),
        "utilisateur_id",
        logout_at.alias("logout_at"),
        F.when(has_matching_login, F.col("before.id")).alias("login_id"),
        F.when(has_matching_login, seconds_between(login_at, logout_at)).alias(
            "seconds"
        ),
    )


def is_deleted_account_row() -> Column:
    """Match log rows of deleted accounts: the user id is null, but the message is only logged for known users."""
    known_user_messages = [
        events.LOGGED_IN,
        events.LOGGED_OUT,
        events.BAD_PASSWORD,
        events.INACTIVE_ACCOUNT,
    ]
    return F.col("utilisateur_id").isNull() & F.col("message").isin(known_user_messages)


def is_erased() -> Column:
    return F.col("email_tentative") == _erased_email_placeholder()


def get_deleted_emails(log: DataFrame) -> DataFrame:
    """Return the distinct ``email_tentative`` values of deleted accounts, excluding rows already erased."""
    return (
        log.filter(is_deleted_account_row() & ~is_erased())
        .select("email_tentative")
        .distinct()
    )


def find_rows_to_erase(log: DataFrame, emails: DataFrame) -> DataFrame:
    """Return log rows with a null user id and an email in ``emails``, regardless of message."""
    return lookup(
        log.filter(F.col("utilisateur_id").isNull()),
        emails,
        "email_tentative",
        "id",
        "left_semi",
    )


def erase(emails: DataFrame, log: DataFrame) -> DataFrame:
    """Redact the email, IP address and user agent of rows matching ``find_rows_to_erase``, preserving daily counts."""
    has_no_user = F.col("utilisateur_id").isNull()
    flagged_rows = lookup(
        log.filter(has_no_user),
        emails.withColumn("deleted", F.lit(True)),
        "email_tentative",
        "id",
    )
    replacements = {
        "email_tentative": _erased_email_placeholder(),
        "adresse_ip": None,
        "user_agent": None,
    }
    redacted_columns = {
        name: F.when(F.col("deleted"), replacement).otherwise(F.col(name))
        for name, replacement in replacements.items()
    }
    return log.filter(~has_no_user).unionByName(
        flagged_rows.withColumns(redacted_columns).drop("deleted")
    )


def summarize_deleted_account_logs(users: DataFrame, log: DataFrame) -> DataFrame:
    """Summarize deleted accounts' log rows by email, with each email's current owner. Erased rows are excluded."""
    email_owners = users.select(
        F.col("email").alias("email_tentative"), F.col("id").alias("current_user_id")
    )
    return (
        log.filter(is_deleted_account_row() & ~is_erased())
        .groupBy("email_tentative")
        .agg(
            F.count("*").alias("traces"),
            F.count_distinct("adresse_ip").alias("addresses"),
            F.min("date_heure").alias("first_seen"),
            F.max("date_heure").alias("last_seen"),
        )
        .join(email_owners, "email_tentative", "left")
    )


def _erased_email_placeholder() -> Column:
    """Return a placeholder unique to each row, so erased rows cannot be linked or mistaken for an attack."""
    return F.concat(F.lit("erased "), "id")
