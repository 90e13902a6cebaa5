"""SQL UDFs for token validation and permission checks.

Both work in SELECT, WHERE, GROUP BY and aggregates, and the permission check also works in JOIN ... ON. Spark does not
support the remaining cases, but each has a workaround:

- SQL UDFs are not allowed in ORDER BY. Select the call with an alias and order by that alias.
- The token check compares timestamps in a subquery, which Spark cannot plan in JOIN ... ON. Join the table function
  instead: ``JOIN LATERAL session_du_token(token, time)`` keeps rows with a valid token and adds the session and its
  user, while ``LEFT JOIN LATERAL`` also keeps unmatched rows. Join ``permissions_de_utilisateur(user)`` the same way.

Each call is planned as a join on its arguments. If the data is skewed by user or token, group by that key in a
subquery and call the function on the result, as ``USER_PERMISSIONS_SQL`` does. End the subquery with ``DISTRIBUTE BY``
on the same key, or the optimizer will push the call below the aggregation.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from gatewright.database import Database
from gatewright.functions.outcomes import map_values
from gatewright.operators.access import (
    PERMISSION_KEY,
    get_active_user_ids,
    get_granted_permissions,
)
from gatewright.operators.gates import DEFAULT_POLICY
from gatewright.operators.requests import needs_session
from gatewright.plans.joins import lookup, lookup_catalog
from gatewright.plans.staging import materialize

TOKEN_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION est_token_valide(asked_token STRING, asked_at TIMESTAMP_NTZ)
RETURNS BOOLEAN
COMMENT 'Whether the token opens an unrevoked, unexpired session of an active user'
RETURN EXISTS (
    SELECT 1 FROM usable_sessions WHERE token = asked_token AND date_expiration > asked_at
)
"""

PERMISSION_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION utilisateur_a_permission(
    asked_user BIGINT, asked_ressource STRING, asked_action STRING
)
RETURNS BOOLEAN
COMMENT 'Whether the user is active and a role grants them this action on this resource'
RETURN (
    (asked_user, asked_ressource, asked_action) IN (SELECT utilisateur_id, ressource, action FROM usable_permissions)
) IS TRUE
"""

SESSION_TABLE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION session_du_token(asked_token STRING, asked_at TIMESTAMP_NTZ)
RETURNS TABLE (session_id BIGINT, utilisateur_id BIGINT, date_expiration TIMESTAMP_NTZ)
COMMENT 'The session that the token opens at this time; no row if the token is not valid'
RETURN SELECT id, utilisateur_id, date_expiration FROM usable_sessions
       WHERE token = asked_token AND date_expiration > asked_at
"""

PERMISSION_TABLE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION permissions_de_utilisateur(asked_user BIGINT)
RETURNS TABLE (ressource STRING, action STRING, role_ids ARRAY<BIGINT>)
COMMENT 'What an active user may do, each pair once, with the roles that grant it'
RETURN SELECT ressource, action, role_ids
       FROM (SELECT utilisateur_id, ressource, action, sort_array(collect_set(role_id)) AS role_ids
             FROM usable_permissions GROUP BY utilisateur_id, ressource, action)
       WHERE utilisateur_id = asked_user
"""

REQUEST_CALLERS_SQL = """
SELECT r.request_id, r.operation, r.ressource, r.action, s.session_id, s.utilisateur_id
FROM {requests} r LEFT JOIN LATERAL session_du_token(r.token, r.ts) s
"""

GRANTING_ROLES_SQL = """
SELECT c.utilisateur_id, c.ressource, c.action, p.role_ids
FROM (SELECT DISTINCT utilisateur_id, ressource, action FROM {callers}) c
JOIN LATERAL permissions_de_utilisateur(c.utilisateur_id) p ON p.ressource = c.ressource AND p.action = c.action
"""

SESSION_VALIDITY_SQL = """
SELECT id AS session_id, utilisateur_id, est_token_valide(token, CAST(:now AS TIMESTAMP_NTZ)) AS valide
FROM {sessions}
"""

USER_PERMISSIONS_SQL = """
SELECT utilisateur_id,
       utilisateur_a_permission(utilisateur_id, 'users', 'read') AS can_read,
       utilisateur_a_permission(utilisateur_id, 'users', 'write') AS can_write,
       utilisateur_a_permission(utilisateur_id, 'users', 'delete') AS can_delete
FROM (SELECT DISTINCT utilisateur_id FROM {sessions} DISTRIBUTE BY utilisateur_id)
"""


def register_access_functions(db: Database) -> None:
    """Register ``est_token_valide(token, time)`` and ``utilisateur_a_permission(user, ressource, action)``.

    The names match those analysts use in the service's database. They are SQL UDFs over two views, so Spark plans
    each call as a join and no rows are serialized to Python. For null or unknown arguments they return false, and
    the table functions ``session_du_token(token, time)`` and ``permissions_de_utilisateur(user)`` return no rows.
    """
    active_users = get_active_user_ids(db)
    sessions = lookup(
        db.sessions.filter("actif"), active_users, "utilisateur_id", "id", "left_semi"
    )
    sessions.select(
        "id", "utilisateur_id", "token", "date_expiration"
    ).createOrReplaceTempView("usable_sessions")
    permissions = lookup_catalog(
        db.role_links, get_granted_permissions(db), "role_id", "utilisateur_id"
    )
    permissions = permissions.join(active_users, "utilisateur_id")
    permissions.select(
        "utilisateur_id", "ressource", "action", "role_id"
    ).createOrReplaceTempView("usable_permissions")
    for definition in (
        TOKEN_FUNCTION,
        PERMISSION_FUNCTION,
        SESSION_TABLE_FUNCTION,
        PERMISSION_TABLE_FUNCTION,
    ):
        db.spark.sql(definition)


def get_session_permissions(db: Database, now: datetime) -> DataFrame:
    """Return each session's validity as of ``now`` and its user's permissions on the ``users`` resource.

    Permissions are evaluated once per user and then joined back, because sessions may be heavily skewed by user.
    """
    register_access_functions(db)
    sessions = db.spark.sql(
        SESSION_VALIDITY_SQL, args={"now": now.isoformat()}, sessions=db.sessions
    )
    permissions = db.spark.sql(USER_PERMISSIONS_SQL, sessions=db.sessions)
    return lookup(sessions, permissions, "utilisateur_id", "session_id").select(
        *sessions.columns, *permissions.columns[1:]
    )


def get_request_grants(db: Database, requests: DataFrame) -> DataFrame:
    """Return the valid session and the authorizing roles for each distinct request that requires a session.

    ``ressource`` and ``action`` identify the required permission, if any. ``role_ids`` is null unless one of the
    caller's roles grants it. The first lateral join is materialized separately so that Spark can split a hot token's
    rows across tasks. The second is evaluated once per caller.
    """
    register_access_functions(db)
    required_permissions = {
        operation: permission
        for operation, permission in DEFAULT_POLICY.items()
        if permission
    }
    permission_columns = {
        column: map_values(
            "operation",
            {
                operation: permission[index]
                for operation, permission in required_permissions.items()
            },
        )
        for index, column in enumerate(PERMISSION_KEY)
    }
    protected_requests = (
        requests.filter(needs_session())
        .select("request_id", "ts", "operation", "token")
        .distinct()
    )
    callers = materialize(
        db.spark.sql(
            REQUEST_CALLERS_SQL,
            requests=protected_requests.withColumns(permission_columns),
        )
    )
    roles = db.spark.sql(GRANTING_ROLES_SQL, callers=callers)
    grants = lookup(callers, roles, ["utilisateur_id", *PERMISSION_KEY], "request_id")
    return grants.select(*callers.columns, "role_ids")
