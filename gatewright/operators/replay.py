"""Replay requests with serial semantics, so that each request sees all earlier changes.

Sessions, expiry and roles are fixed, so an outcome depends on request order in only three ways: whether the
caller still exists and is active, whether the token was logged out, and whether the target or the email still
exists. Given the accepted edits and deletions, all three are as-of joins.

An edit or deletion is in turn accepted only if its caller is still authenticated. This circular dependency is limited
to requests in which administrators modify each other, so only those are resolved sequentially, in ``standing``.
"""

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.database import Database
from gatewright.functions.credentials import (
    PasswordVerifier,
    PasswordHasher,
    hash_password,
    password_matches,
)
from gatewright.functions.outcomes import first_match, has_outcome, with_outcome
from gatewright.operators import accounts, sessions
from gatewright.operators.access import is_active
from gatewright.operators.batch import BatchDecisions
from gatewright.operators.gates import (
    DEFAULT_POLICY,
    Policy,
    auth_rejection_reason,
    authorized_outcome,
    with_session_lookup,
)
from gatewright.operators.requests import (
    OUTCOME_COLUMNS,
    REQUEST_ORDER,
    get_protected_requests,
    is_operation,
    needs_session,
    parse_bodies,
    request_order,
    get_distinct_requests,
    with_earlier_claim,
)
from gatewright.operators.serving import read_outcome, with_target
from gatewright.operators.standing import (
    ROWS_PER_BLOCK,
    is_logout,
    resolve_accepted_attempts,
    with_admin_status,
)
from gatewright.plans.joins import lookup, union_all
from gatewright.plans.staging import (
    materialize,
    materialize_concurrently,
    run_concurrently,
)
from gatewright.schema import USERS


def replay_requests(
    db: Database,
    requests: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    check: PasswordVerifier = password_matches,
    block_rows: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return the outcome of each distinct request, evaluated in ``REQUEST_ORDER``. No table is modified."""
    return union_all(
        decisions.select(OUTCOME_COLUMNS)
        for decisions in _replay(db, requests, policy, check, block_rows)
    )


def decide_in_order(
    db: Database,
    requests: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    check: PasswordVerifier = password_matches,
    hasher: PasswordHasher = hash_password,
) -> BatchDecisions:
    """Return the outcomes of ``replay_requests`` along with the data that each accepted request writes.

    No request involving a user is accepted after that user is deleted. Applying these decisions as one batch, with
    deletions last, therefore produces the same tables as applying them sequentially.
    """
    calls, visits = _replay(db, requests, policy, check, ROWS_PER_BLOCK)
    calls, visits = materialize_concurrently(
        calls=calls, visits=visits.drop("secret", "chosen")
    ).values()
    signups = materialize(
        _with_new_accounts(
            db, requests, visits.filter(is_operation("register")), hasher
        )
    )

    new_accounts = signups.filter(has_outcome("created")).select("email", "id")
    user_id = F.when(F.col("is_stored"), F.col("caller_id")).otherwise(F.col("id"))
    logins = lookup(
        visits.filter(is_operation("login")), new_accounts, "email", "request_id"
    ).select(
        *OUTCOME_COLUMNS,
        "email",
        F.when(has_outcome(*sessions.MATCHED_OUTCOMES), user_id).alias(
            "utilisateur_id"
        ),
    )
    caller_cols = [
        F.col("caller_id").alias("utilisateur_id"),
        F.col("caller_email").alias("email"),
    ]
    return BatchDecisions(
        signups=signups,
        logins=materialize(sessions.with_new_token(logins)),
        logouts=calls.filter(is_logout()).select(
            *OUTCOME_COLUMNS, "session_id", *caller_cols
        ),
        updates=accounts.truncate_names(
            calls.filter(is_operation("update_user"))
        ).withColumn("date_modification", calls.ts),
        deletions=calls.filter(is_operation("delete_user")),
        reads=calls.filter(~is_operation("logout", "update_user", "delete_user")),
    )


def _replay(
    db: Database,
    requests: DataFrame,
    policy: Policy,
    check: PasswordVerifier,
    block_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the decisions for requests that need a session (``calls``) and for sign-ups and logins (``visits``)."""
    calls, visits = materialize_concurrently(
        calls=_resolve_calls(db, requests, policy),
        visits=_resolve_signups_and_logins(db, requests, check),
    ).values()
    attempts = _get_candidate_changes(calls)
    changes = _with_authentication(
        attempts, resolve_accepted_attempts(attempts, block_rows)
    ).filter(F.col("authenticated") & ~is_logout())
    changes = materialize(changes.select(attempts.columns))
    tasks = {
        "calls": partial(_decide_calls, calls, changes),
        "visits": partial(_decide_signups_and_logins, visits, changes),
    }
    return tuple(run_concurrently(db.spark, tasks).values())


def _with_new_accounts(
    db: Database, requests: DataFrame, signups: DataFrame, hasher: PasswordHasher
) -> DataFrame:
    """Add account columns to successful sign-ups. Passwords are parsed again because the replay does not keep them."""
    passwords = parse_bodies(
        get_distinct_requests(requests, "register"), ["email", "password"]
    ).select("request_id", "password")
    created = accounts.truncate_names(
        signups.filter(has_outcome("created")).join(passwords, "request_id")
    )
    created = created.select(
        *OUTCOME_COLUMNS,
        "email",
        "nom",
        "prenom",
        "password",
        F.col("ts").alias("date_creation"),
    )
    created = accounts.with_password_hash(
        db.with_new_ids(USERS, created, "request_id"), hasher
    )
    return union_all(
        [created, signups.filter(~has_outcome("created")).select(OUTCOME_COLUMNS)]
    )


def _resolve_calls(db: Database, requests: DataFrame, policy: Policy) -> DataFrame:
    """Enrich protected requests with caller and target attributes from the stored tables."""
    calls = parse_bodies(
        with_session_lookup(db, get_protected_requests(requests), policy)
    )
    return with_target(db, calls.drop("token", "email", "password"))


def _resolve_signups_and_logins(
    db: Database, requests: DataFrame, check: PasswordVerifier
) -> DataFrame:
    """Join sign-ups and logins to the stored users on email, treating the matched user as the caller.

    A login to an account created in this run must match the sign-up's password. The ``secret`` column holds a salted
    hash, which allows that comparison without persisting the plaintext password.
    """
    stored_users = db.users.select(
        "email",
        "password_hash",
        F.col("id").alias("caller_id"),
        is_active().alias("caller_active"),
    )
    visits = (
        requests.filter(~needs_session())
        .select("request_id", "ts", "operation", "body")
        .distinct()
    )
    salted_hash = hash_password(
        F.col("password"), F.concat(F.lit(uuid.uuid4().hex), "email")
    )
    return lookup(parse_bodies(visits), stored_users, "email", "request_id").select(
        *REQUEST_ORDER,
        *[
            "operation",
            "verdict",
            "email",
            "nom",
            "prenom",
            "caller_id",
            "caller_active",
        ],
        check(F.col("password"), F.col("password_hash")).alias("matches_stored"),
        F.substring_index(salted_hash, "$", -1).alias("secret"),
    )


def _with_call_outcomes(
    calls: DataFrame, authenticated: Column, target_exists: Column
) -> DataFrame:
    outcome = first_match(
        (is_operation("update_user"), accounts.update_outcome(target_exists)),
        (is_operation("delete_user"), accounts.deletion_outcome(target_exists)),
        (is_operation("logout"), authorized_outcome(otherwise="logged_out")),
        otherwise=read_outcome(target_exists),
    )
    return with_outcome(
        calls.withColumn("refusal", auth_rejection_reason(authenticated)), outcome
    )


def _get_candidate_changes(calls: DataFrame) -> DataFrame:
    """Return the edits, deletions and logouts that succeed if their caller is still authenticated.

    ``subject`` is the affected user, and ``leaves_active`` is that user's active flag after the change.
    """
    write_calls = calls.filter(is_operation("update_user", "delete_user", "logout"))
    candidates = _with_call_outcomes(
        write_calls, F.col("session_id").isNotNull(), F.col("target_stored")
    )
    return candidates.filter(has_outcome("updated", "deleted", "logged_out")).select(
        *REQUEST_ORDER,
        *["operation", "session_id", "caller_id", "caller_active", "permitted"],
        F.when(is_logout(), F.col("caller_id"))
        .otherwise(F.col("target_id"))
        .alias("subject"),
        is_active().alias("leaves_active"),
    )


def _with_authentication(calls: DataFrame, accepted_changes: DataFrame) -> DataFrame:
    """Add ``authenticated``: true if the caller still exists, is active and has not already logged out this token."""
    is_valid_caller = F.col("active_now") & ~F.col("caller_gone")
    calls = with_admin_status(calls, accepted_changes)
    calls = with_earlier_claim(
        calls, "session_id", is_logout() & is_valid_caller & F.col("permitted")
    )
    return calls.withColumn("authenticated", is_valid_caller & ~F.col("claimed"))


def _decide_calls(calls: DataFrame, changes: DataFrame) -> DataFrame:
    deletions = changes.filter(is_operation("delete_user")).groupBy(
        F.col("subject").alias("target_id")
    )
    calls = lookup(
        calls,
        deletions.agg(F.min(request_order()).alias("deleted_at")),
        "target_id",
        "request_id",
    )
    target_exists = F.col("target_stored") & F.coalesce(
        F.col("deleted_at") >= request_order(), F.lit(True)
    )
    return _with_call_outcomes(
        _with_authentication(calls, changes), F.col("authenticated"), target_exists
    )


def _decide_signups_and_logins(visits: DataFrame, changes: DataFrame) -> DataFrame:
    """Add outcomes to sign-ups and logins.

    An email has at most two owners: the stored user until deleted, then the first valid sign-up for the rest of the run.
    """
    has_stored_user = F.col("caller_id").isNotNull() & ~F.col("caller_gone")
    visits = with_admin_status(visits, changes).withColumn("is_stored", has_stored_user)
    first_signups = (
        visits.filter(
            is_operation("register") & accounts.is_valid_signup() & ~has_stored_user
        )
        .groupBy("email")
        .agg(
            F.min(request_order()).alias("created_at"),
            F.min_by("secret", request_order()).alias("chosen"),
        )
    )
    email_exists = has_stored_user | F.coalesce(
        F.col("created_at") < request_order(), F.lit(False)
    )
    password_ok = F.when(has_stored_user, F.col("matches_stored")).otherwise(
        F.col("secret") == F.col("chosen")
    )
    outcome = F.when(
        is_operation("register"), accounts.signup_outcome(email_exists)
    ).otherwise(
        sessions.login_outcome(
            email_exists, ~has_stored_user | F.col("active_now"), password_ok
        )
    )
    return with_outcome(lookup(visits, first_signups, "email", "request_id"), outcome)
