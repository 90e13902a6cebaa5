"""Authenticate requests by session token, then authorize them against each operation's required permission."""

from collections.abc import Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.database import Database, get_earliest_date
from gatewright.functions.outcomes import first_match, null_unless, with_outcome
from gatewright.functions.text import is_blank
from gatewright.operators.access import (
    get_granted_permissions,
    is_active,
    select_user_columns,
)
from gatewright.operators.requests import (
    is_operation,
    needs_session,
    get_distinct_requests,
)
from gatewright.plans.joins import lookup, lookup_catalog, narrowed_to
from gatewright.plans.staging import materialize
from gatewright.schema import SESSIONS

Policy = Mapping[str, tuple[str, str] | None]

# The (ressource, action) each operation requires in addition to a valid session. Unlisted operations are forbidden.
DEFAULT_POLICY: Policy = {
    "logout": None,
    "profile": None,
    "logs": None,
    "user_permissions": None,
    "list_users": ("users", "read"),
    "get_user": ("users", "read"),
    "update_user": ("users", "write"),
    "delete_user": ("users", "delete"),
}

CALLER_COLUMNS = ["session_id", "caller_id", "caller_email"]


def with_session_lookup(
    db: Database, requests: DataFrame, policy: Policy | None = None
) -> DataFrame:
    """Resolve each request's token to a session that is valid at ``ts`` and belongs to an existing user.

    Adds ``has_token``, plus ``CALLER_COLUMNS`` and ``caller_active``, which are null if no session matches.
    ``permitted`` indicates whether the caller's roles satisfy ``policy`` and is always true if ``policy`` is None.
    """
    # The service never purges sessions, so most expired before the earliest request and can be pruned on read.
    sessions = db.read_since(SESSIONS, get_earliest_date(requests)).filter(
        db.seeking(SESSIONS, "token", requests)
    )
    sessions = narrowed_to(sessions, requests, ["token"])
    # Each token matches at most one session, so the token count is an upper bound on the number of callers.
    sessions = join_sessions_to_callers(
        db, sessions, policy or {}, at_most=requests.select("token")
    )
    return with_prepared_session(requests, sessions, policy)


def join_sessions_to_callers(
    db: Database, sessions: DataFrame, policy: Policy, at_most: DataFrame | None = None
) -> DataFrame:
    """Inner join unrevoked ``sessions`` to users, adding the caller columns and permission flags for auth checks."""
    sessions = sessions.filter("actif").select(
        "token", "date_expiration", "utilisateur_id", "id"
    )
    filter_to_callers = partial(
        narrowed_to, rows=sessions, keys=["utilisateur_id"], at_most=at_most
    )
    users = filter_to_callers(
        select_user_columns(
            db, F.col("email").alias("caller_email"), is_active().alias("caller_active")
        )
    )
    flag_conditions = {
        flag: (F.col("ressource") == resource) & (F.col("action") == action)
        for (resource, action), flag in _get_permission_flag_names(policy).items()
    }
    if flag_conditions:
        roles = (
            get_granted_permissions(db)
            .filter(reduce(or_, flag_conditions.values()))
            .withColumns(flag_conditions)
        )
        links = lookup_catalog(
            filter_to_callers(db.role_links), roles, "role_id", "utilisateur_id"
        )
        flags = links.groupBy("utilisateur_id").agg(
            *[F.max(flag).alias(flag) for flag in flag_conditions]
        )
        users = users.join(flags, "utilisateur_id", "left")
    matched_sessions = lookup(sessions, users, "utilisateur_id", "id", "inner")
    return matched_sessions.withColumnsRenamed(
        {"utilisateur_id": "caller_id", "id": "session_id"}
    )


def get_privileged_sessions(db: Database, policy: Policy) -> DataFrame:
    """Return ``join_sessions_to_callers`` rows for active users with any permission required by ``policy``."""
    is_privileged = reduce(or_, map(F.col, _get_permission_flag_names(policy).values()))
    return join_sessions_to_callers(db, db.sessions, policy).filter(
        F.col("caller_active") & is_privileged
    )


def with_prepared_session(
    requests: DataFrame, sessions: DataFrame, policy: Policy | None
) -> DataFrame:
    """Like ``with_session_lookup``, but use ``sessions`` built by ``join_sessions_to_callers`` with the same policy."""
    return lookup(requests, sessions, "token", "request_id").select(
        *requests.columns,
        (~is_blank("token")).alias("has_token"),
        *null_unless(
            F.col("date_expiration") > F.col("ts"), *CALLER_COLUMNS, "caller_active"
        ),
        (F.lit(True) if policy is None else _is_permitted(policy)).alias("permitted"),
    )


def validate_tokens(db: Database, checks: DataFrame) -> DataFrame:
    """Add a ``valide`` flag: the token's session is neither revoked nor expired at ``ts``, and its user is active."""
    return with_session_lookup(db, checks).select(
        *checks.columns, is_active("caller_active").alias("valide")
    )


def is_authenticated() -> Column:
    """Check whether a request from ``with_session_lookup`` has a caller who is active in the stored tables."""
    return needs_session() & F.col("has_token") & is_active("caller_active")


def auth_rejection_reason(authenticated: Column) -> Column:
    """Return the rejection reason, or null if the request passes the auth checks. 401 takes precedence over 403."""
    return first_match(
        (~needs_session(), None),
        (~F.col("has_token"), "missing_token"),
        (~authenticated, "invalid_token"),
        (~F.col("permitted"), "forbidden"),
    )


def authorize(
    db: Database, requests: DataFrame, policy: Policy | None = DEFAULT_POLICY
) -> DataFrame:
    """Authenticate deduplicated requests and, if a ``policy`` is given, check their permissions.

    Drops ``token`` and adds ``refusal``, ``session_id``, ``caller_id`` and ``caller_email``. The caller columns
    are populated for every authenticated request, even if it is forbidden.
    """
    caller_columns = null_unless(is_authenticated(), *CALLER_COLUMNS)
    return (
        with_session_lookup(db, requests, policy)
        .select(
            *requests.columns,
            *caller_columns,
            auth_rejection_reason(is_authenticated()).alias("refusal"),
        )
        .drop("token")
    )


def authorize_operation(
    db: Database, requests: DataFrame, operation: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Deduplicate and authorize the requests for one operation, and materialize the result for reuse."""
    return materialize(
        authorize(
            db,
            get_distinct_requests(requests, operation),
            filter_policy(operation, policy=policy),
        )
    )


def filter_policy(*operations: str, policy: Policy = DEFAULT_POLICY) -> Policy:
    """Restrict a policy to the given ``operations`` to avoid unnecessary permission lookups."""
    return {
        operation: permission
        for operation, permission in policy.items()
        if operation in operations
    }


def authorized_outcome(*rules: tuple[Column, str], otherwise: str) -> Column:
    """Return the auth rejection reason if there is one, or else the outcome of the first matching rule."""
    return first_match(
        (F.col("refusal").isNotNull(), F.col("refusal")), *rules, otherwise=otherwise
    )


def get_auth_outcomes(
    db: Database, requests: DataFrame, policy: Policy | None = DEFAULT_POLICY
) -> DataFrame:
    """Return each distinct request with its caller and an outcome based only on the auth checks."""
    distinct_requests = requests.select(
        "request_id", "ts", "operation", "token"
    ).distinct()
    return with_outcome(
        authorize(db, distinct_requests, policy), authorized_outcome(otherwise="ok")
    )


def _is_permitted(policy: Policy) -> Column:
    flags = _get_permission_flag_names(policy)
    conditions = [
        is_operation(operation) & (F.col(flags[permission]) if permission else True)
        for operation, permission in policy.items()
    ]
    return F.coalesce(reduce(or_, conditions, F.lit(False)), F.lit(False))


def _get_permission_flag_names(policy: Policy) -> dict[tuple[str, str], str]:
    return {
        permission: f"holds_{index}"
        for index, permission in enumerate(policy.values())
        if permission
    }
