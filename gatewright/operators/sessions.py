"""Batch login and logout processing, audit logging and session cleanup.

As with accounts, ``decide_*`` determines request outcomes and ``apply_*`` updates the tables. Materialize the
decisions between the two steps, because token generation is non-deterministic.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.database import Database, get_earliest_date, get_partition_names
from gatewright.functions.clock import timestamp_literal, interval_literal
from gatewright.functions.credentials import (
    PasswordVerifier,
    password_matches,
    random_secret,
)
from gatewright.functions.log_events import LOGGED_OUTCOMES
from gatewright.functions.outcomes import (
    first_match,
    has_outcome,
    null_unless,
    map_values,
    with_outcome,
)
from gatewright.operators.access import is_active, select_user_columns
from gatewright.operators.gates import authorized_outcome
from gatewright.operators.requests import (
    OUTCOME_COLUMNS,
    parse_bodies,
    with_earlier_claim,
)
from gatewright.plans.joins import lookup
from gatewright.plans.sizes import fits_broadcast
from gatewright.plans.staging import materialize
from gatewright.schema import (
    MAX_EMAIL_LENGTH,
    LOGGED_REQUESTS,
    LOGIN_LOG,
    SESSIONS,
    STRING,
    Table,
)

SESSION_LIFETIME = timedelta(hours=24)
# Login outcomes for which the email matches an existing user.
MATCHED_OUTCOMES = ("ok", "bad_password", "inactive")


def login_outcome(
    user_exists: Column, user_active: Column, password_ok: Column
) -> Column:
    """Return the login outcome. Inactive accounts fail regardless of password; emails too long to log are invalid."""
    return first_match(
        (F.col("verdict") != "ok", F.col("verdict")),
        (F.length("email") > MAX_EMAIL_LENGTH, "invalid"),
        (~user_exists, "unknown_email"),
        (~user_active, "inactive"),
        (password_ok, "ok"),
        otherwise="bad_password",
    )


def classify_logins(
    db: Database, attempts: DataFrame, verifier: PasswordVerifier = password_matches
) -> DataFrame:
    """Return the outcome, ``email`` and matched user for deduplicated login attempts, dropping all secrets."""
    active = is_active().alias("active")
    accounts = select_user_columns(
        db, "email", "password_hash", "nom", "prenom", active
    )
    attempts = lookup(
        parse_bodies(attempts, ["email", "password"]), accounts, "email", "request_id"
    )
    # A Python UDF verifier runs on every row, so pass it nulls where the result is not needed.
    password, stored_hash = null_unless(
        F.col("active") & (F.col("verdict") == "ok"), "password", "password_hash"
    )
    outcome = login_outcome(
        F.col("utilisateur_id").isNotNull(),
        F.col("active"),
        verifier(password, stored_hash),
    )
    user_columns = null_unless(
        has_outcome(*MATCHED_OUTCOMES), "utilisateur_id", "nom", "prenom"
    )
    return with_outcome(attempts, outcome).select(
        *OUTCOME_COLUMNS, *user_columns, "email"
    )


def decide_logins(
    db: Database, attempts: DataFrame, verifier: PasswordVerifier = password_matches
) -> DataFrame:
    """Classify deduplicated attempts and add a new ``token`` and ``date_expiration`` to each successful login."""
    return with_new_token(classify_logins(db, attempts, verifier))


def with_new_token(logins: DataFrame) -> DataFrame:
    is_success = has_outcome("ok")
    return logins.withColumns(
        {
            "token": F.when(is_success, random_secret()),
            "date_expiration": F.when(
                is_success, F.col("ts") + interval_literal(SESSION_LIFETIME)
            ),
        }
    )


def build_new_sessions(db: Database, logins: DataFrame) -> DataFrame:
    """Return the successful logins, each with a new session ``id``."""
    return db.with_new_ids(SESSIONS, logins.filter(has_outcome("ok")), "request_id")


def issue_sessions(db: Database, logins: DataFrame) -> Database:
    """Create a session for each successful login. The user's existing sessions remain valid."""
    return db.append(SESSIONS, build_new_sessions(db, logins), now=F.col("ts"))


def apply_logins(db: Database, logins: DataFrame) -> Database:
    """Create the sessions and log every attempt that reached the user lookup."""
    return log_decisions(issue_sessions(db, logins), logins)


def decide_logouts(requests: DataFrame) -> DataFrame:
    """Determine logout outcomes after auth checks. The first ends the session; later ones get ``invalid_token``."""
    requests = with_earlier_claim(requests, "session_id", F.col("refusal").isNull())
    decisions = with_outcome(
        requests,
        authorized_outcome((F.col("claimed"), "invalid_token"), otherwise="logged_out"),
    )
    session_columns = null_unless(
        has_outcome("logged_out"), "session_id", "utilisateur_id", "email"
    )
    decisions = decisions.withColumnsRenamed(
        {"caller_id": "utilisateur_id", "caller_email": "email"}
    )
    return decisions.select(*OUTCOME_COLUMNS, *session_columns)


def revoke_sessions(db: Database, logouts: DataFrame) -> Database:
    """Mark the logged-out sessions inactive."""
    revocations = logouts.filter(has_outcome("logged_out"))
    revocations = revocations.select(
        F.col("session_id").alias("id"), F.lit(False).alias("still_open")
    )

    def revoke(sessions: DataFrame) -> DataFrame:
        return sessions.join(revocations, "id", "left").withColumn(
            "actif", F.coalesce("still_open", "actif")
        )

    affected_sessions = db.read_since(SESSIONS, get_earliest_date(logouts)).join(
        revocations, "id", "left_semi"
    )
    return db.revise(
        SESSIONS, affected_sessions, revoke, unshuffled=fits_broadcast(revocations)
    )


def apply_logouts(db: Database, logouts: DataFrame) -> Database:
    """Revoke the sessions and log each logout."""
    return log_decisions(revoke_sessions(db, logouts), logouts)


def get_unlogged_decisions(db: Database, decisions: DataFrame) -> DataFrame:
    """Return the login and logout decisions that require a log row and have not been logged yet."""
    return db.unseen(LOGGED_REQUESTS, decisions.filter(has_outcome(*LOGGED_OUTCOMES)))


def log_decisions(db: Database, decisions: DataFrame) -> Database:
    """Log each login and logout decision exactly once, even if several jobs process the same request."""
    log_rows = audit_rows(db, get_unlogged_decisions(db, decisions))
    return record_logged_requests(db.append(LOGIN_LOG, log_rows), log_rows)


def record_logged_requests(db: Database, rows: DataFrame) -> Database:
    """Record the mapping from request ID to log ID for the output of ``audit_rows``."""
    return db.append(
        LOGGED_REQUESTS, rows.withColumnsRenamed({"date_heure": "ts", "id": "log_id"})
    )


def get_logged_rows(db: Database, requests: DataFrame) -> DataFrame:
    """Return the log rows for ``requests`` with their ``request_id``, reading only the matching date partitions."""
    log_ids = db.recorded(LOGGED_REQUESTS, requests).select(
        "request_id", F.col("log_id").alias("id")
    )
    pruned_log = db.read(LOGIN_LOG, get_partition_names(LOGGED_REQUESTS, requests))
    return log_ids.join(pruned_log, "id").select("request_id", *LOGIN_LOG.columns)


def audit_rows(
    db: Database, decisions: DataFrame, log_table: Table = LOGIN_LOG
) -> DataFrame:
    """Build new ``log_table`` rows from login and logout decisions, each with its ``request_id``.

    IP address and user agent are null because the service does not record them.
    """
    loggable_decisions = decisions.filter(has_outcome(*LOGGED_OUTCOMES))
    return db.with_new_ids(log_table, loggable_decisions, "request_id").select(
        "request_id",
        "id",
        "utilisateur_id",
        F.col("email").alias("email_tentative"),
        F.col("ts").alias("date_heure"),
        F.lit(None).cast(STRING).alias("adresse_ip"),
        F.lit(None).cast(STRING).alias("user_agent"),
        map_values(
            "outcome",
            {outcome: success for outcome, (success, _) in LOGGED_OUTCOMES.items()},
        ).alias("succes"),
        map_values(
            "outcome",
            {outcome: message for outcome, (_, message) in LOGGED_OUTCOMES.items()},
        ).alias("message"),
    )


def classify_sessions(db: Database, now: datetime) -> DataFrame:
    """Add each session's ``state`` as of ``now`` and a ``kept`` flag for sessions that are or could become valid.

    Suspended sessions are retained because reactivating the user makes them valid again.
    """
    users = select_user_columns(db, is_active().alias("user_active"))
    is_revoked = ~is_active()
    has_ended = is_revoked | (F.col("date_expiration") <= timestamp_literal(now))
    state = first_match(
        (is_revoked, "revoked"),
        (has_ended, "expired"),
        (F.col("user_active").isNull(), "orphan"),
        (~F.col("user_active"), "suspended"),
        otherwise="live",
    )
    # Most sessions are revoked or expired. Their state does not depend on the user, so they skip the join.
    sessions = materialize(
        lookup(db.sessions.filter(~has_ended), users, "utilisateur_id", "id")
    )
    sessions = sessions.unionByName(
        db.sessions.filter(has_ended), allowMissingColumns=True
    )
    return sessions.select(
        *SESSIONS.columns,
        state.alias("state"),
        state.isin("live", "suspended").alias("kept")
    )
