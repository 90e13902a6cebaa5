"""Jobs that report on logins and sessions."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewright.jobs import SNAPSHOT_TIME
from gatewright.operators import activity, session_load
from gatewright.operators.access import filter_by_user_ids
from gatewright.plans.sizes import fits_broadcast
from gatewright.plans.staging import materialize
from gatewright.schema import LOGIN_LOG
from gatewright.sources.snapshots import publish_once, read_snapshot


def login_history(
    spark: SparkSession,
    data_dir: str,
    depth: int = activity.HISTORY_DEPTH,
    user_ids: tuple[int, ...] | None = None,
) -> DataFrame:
    """Return the latest log rows per user, numbered from 1, optionally filtered to ``user_ids``."""
    return activity.get_login_history(
        filter_by_user_ids(read_snapshot(spark, data_dir), user_ids).log, depth
    )


def failed_logins_by_day(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME, days: int = 7
) -> DataFrame:
    """Count failed login attempts per day, newest first.

    The date range starts at midnight ``days`` days before ``now`` and has no upper bound.
    """
    recent_log = read_snapshot(spark, data_dir).read_since(
        LOGIN_LOG, now.date() - timedelta(days=days)
    )
    return activity.daily_failures(recent_log).orderBy(F.desc("jour"))


def login_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily logins, logouts and failures by cause. Logouts are not counted as logins."""
    return activity.count_daily_outcomes(read_snapshot(spark, data_dir).log)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active user counts for each day."""
    return activity.count_rolling_active_users(read_snapshot(spark, data_dir).log)


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly login retention for each sign-up week cohort."""
    db = read_snapshot(spark, data_dir)
    return activity.compute_cohort_retention(db.users, db.log)


def login_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute login durations by pairing each logout with the preceding login."""
    return activity.compute_login_durations(read_snapshot(spark, data_dir).log)


def deleted_account_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deleted accounts' emails and IP addresses that remain in the login log, to support data erasure."""
    db = read_snapshot(spark, data_dir)
    return activity.summarize_deleted_account_logs(db.users, db.log)


def erase_deleted_account_traces(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the log with deleted accounts' personal data redacted, and return the redacted rows.

    Every row with no user id and a deleted account's email is redacted, including later login attempts with that
    email. Only the affected daily partitions are rewritten. The personal data remains in the input until its owner
    removes those partitions.
    """

    def build_snapshot():
        db = read_snapshot(spark, data_dir)
        deleted_emails = materialize(activity.get_deleted_emails(db.log))
        affected_df = activity.find_rows_to_erase(db.log, deleted_emails)
        erase = partial(activity.erase, deleted_emails)
        return (
            db.revise(
                LOGIN_LOG, affected_df, erase, unshuffled=fits_broadcast(deleted_emails)
            ),
            {},
        )

    published = publish_once(
        spark, "erase_deleted_account_traces", [data_dir], out_dir, build_snapshot
    )
    return published.database.log.filter(activity.is_erased())


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per user, to detect shared accounts and clients that leak sessions."""
    return session_load.compute_peak_concurrent_sessions(
        read_snapshot(spark, data_dir).sessions
    )


def session_load_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open sessions across the service by hour, for capacity planning."""
    return session_load.compute_hourly_session_load(
        read_snapshot(spark, data_dir).sessions
    )


def session_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with no matching login event, and login events with no matching session.

    The service writes both together, so they should always match.
    """
    db = read_snapshot(spark, data_dir)
    return session_load.reconcile_with_log(db.sessions, db.log)
