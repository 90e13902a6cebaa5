"""Streaming jobs. Each processes the available input files and returns the table it maintains.

``run`` takes the ``StreamRun`` options: ``out_dir`` to write to and resume from, ``feed_dir``,
``files_per_batch``, and ``every`` to run continuously. The last two jobs are reports for monitoring the streams.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewright.functions.credentials import (
    PasswordVerifier,
    PasswordHasher,
    hash_password,
    password_matches,
)
from gatewright.jobs import SNAPSHOT_TIME
from gatewright.operators.lateness import (
    ARRIVAL_COLUMNS,
    compute_arrival_delays,
    late_rows,
)
from gatewright.operators.threats import MIN_FAILURES
from gatewright.schema import LOGIN_LOG
from gatewright.sources.inputs import read_input
from gatewright.sources.snapshots import read_snapshot
from gatewright.streaming import (
    access,
    accounts,
    daily_failures,
    logins,
    session_checks,
)
from gatewright.streaming.runner import StreamRun


def stream_login_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    check: PasswordVerifier = password_matches,
    **run,
) -> DataFrame:
    """Authenticate incoming login attempts and log each one exactly once."""
    snapshot = read_snapshot(spark, data_dir, optional=[LOGIN_LOG])
    audit = logins.audit_logins(StreamRun(spark, data_dir, **run), snapshot, check)
    return audit.select(
        "request_id",
        "utilisateur_id",
        "email_tentative",
        "date_heure",
        "succes",
        "message",
    )


def stream_failed_logins(
    spark: SparkSession,
    data_dir: str,
    *,
    lateness: timedelta = daily_failures.WATERMARK_DELAY,
    **run,
) -> DataFrame:
    """Maintain daily failed login counts, updating past days when late log rows arrive.

    Also writes ``failure_bulletins``, which reports each day once, ``lateness`` after it ends, plus later corrections.
    """
    tables = daily_failures.count_daily_failures(
        StreamRun(spark, data_dir, **run), lateness
    )
    return tables.read(daily_failures.DAILY_FAILURES)


def stream_failure_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    period: timedelta = logins.ALERT_WINDOW,
    slide: timedelta = logins.ALERT_SLIDE,
    min_failures: int = MIN_FAILURES,
    **run,
) -> DataFrame:
    """Emit an alert as soon as an email reaches ``min_failures`` failed attempts within a sliding window."""
    return logins.raise_failure_alerts(
        StreamRun(spark, data_dir, **run), period, slide, min_failures
    )


def stream_session_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    lateness: timedelta = session_checks.LATENESS,
    **run,
) -> DataFrame:
    """Validate incoming requests against session state, tracking token issuance, logout and expiration.

    A token's state is retained for ``lateness`` after it was last needed. Later rows are still evaluated correctly.
    """
    tables = session_checks.check_sessions(
        StreamRun(spark, data_dir, **run), read_snapshot(spark, data_dir), lateness
    )
    return session_checks.get_session_decisions(tables).select(
        "request_id", "outcome", "utilisateur_id"
    )


def stream_access_denials(spark: SparkSession, data_dir: str, **run) -> DataFrame:
    """Count denied permission checks per user and hour as they arrive."""
    return access.count_denials(
        StreamRun(spark, data_dir, **run), read_snapshot(spark, data_dir)
    )


def stream_registrations(
    spark: SparkSession, data_dir: str, *, hasher: PasswordHasher = hash_password, **run
) -> DataFrame:
    """Create users from incoming registrations, enforcing email uniqueness."""
    users = accounts.register_users(
        StreamRun(spark, data_dir, **run), read_snapshot(spark, data_dir), hasher
    )
    created = users.filter(F.col("request_id").isNotNull())
    return created.select("email", "request_id", "id", "nom", "prenom", "date_creation")


def stream_user_changes(spark: SparkSession, data_dir: str, **run) -> DataFrame:
    """Maintain a replica of the users table from the stream of updates and deletes."""
    users = accounts.apply_user_changes(
        StreamRun(spark, data_dir, **run), read_snapshot(spark, data_dir)
    )
    return users.select("id", "email", "nom", "prenom", "actif", "date_modification")


def overturned_session_checks(
    spark: SparkSession, data_dir: str, since: date | None = None
) -> DataFrame:
    """List requests that were incorrectly allowed or denied because a logout or session arrived late.

    ``data_dir`` is the ``out_dir`` of ``stream_session_checks``. If ``since`` is set, earlier requests are excluded.
    """
    tables = read_snapshot(spark, data_dir)
    if session_checks.ARRIVAL_DECISIONS.name not in tables.versions:
        raise FileNotFoundError(f"No session checks are published in {data_dir}.")
    return session_checks.get_overturned_decisions(tables, since)


def feed_lateness(
    spark: SparkSession,
    data_dir: str,
    feeds: tuple[str, ...] = tuple(table.name for table in ARRIVAL_COLUMNS),
    seconds: tuple[int, ...] = (0, 60, 600, 3600, 21_600, 86_400, 604_800),
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Count rows per feed whose arrival delay exceeds each threshold in ``seconds``, to tune the streams' ``lateness``.

    The watermark advances only between micro-batches, so a stream may see fewer late rows. Feeds with no timestamped
    rows are omitted.
    """
    tables_by_name = {table.name: table for table in ARRIVAL_COLUMNS}
    if not feeds or not tables_by_name.keys() >= set(feeds):
        raise ValueError(f"Choose feeds among {', '.join(tables_by_name)}.")
    delays = compute_arrival_delays(
        {
            tables_by_name[name]: read_input(spark, data_dir, tables_by_name[name])
            for name in feeds
        },
        now,
    )
    return late_rows(delays, [timedelta(seconds=threshold) for threshold in seconds])
