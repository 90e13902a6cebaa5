"""DuckDB SQL reference queries for the jobs in ``access``."""

from gatewright.jobs.answers_sql import SERVE_USER_DETAILS, SERVE_USER_PAGES
from gatewright.jobs.shared_sql import (
    DECISIONS_CTE,
    AUTH_CHECKS_CTE,
    USER_PERMISSIONS_CTE,
    NOW,
    STATUS_EXPR,
)

EFFECTIVE_PERMISSIONS = f"""
WITH {USER_PERMISSIONS_CTE}
SELECT utilisateur_id, email, nom AS permission, ressource, action FROM held
"""

HAS_PERMISSION = f"""
WITH {USER_PERMISSIONS_CTE}
SELECT DISTINCT check_id, c.utilisateur_id, c.ressource, c.action, h.actif IS TRUE AS a_permission
FROM permission_checks c LEFT JOIN held h USING (utilisateur_id, ressource, action)
"""

EXPLAIN_ACCESS_DECISIONS = """
WITH checks AS (
    SELECT DISTINCT c.check_id, u.id AS user_id, u.actif, p.id AS permission_id,
           (SELECT list(DISTINCT role_id ORDER BY role_id)
            FROM utilisateur_roles l JOIN role_permissions g USING (role_id)
            WHERE l.utilisateur_id = u.id AND g.permission_id = p.id AND u.actif) AS through
    FROM permission_checks c
    LEFT JOIN utilisateurs u ON u.id = c.utilisateur_id
    LEFT JOIN permissions p USING (ressource, action))
SELECT check_id,
       CASE WHEN user_id IS NULL THEN 'unknown_user'
            WHEN actif IS NOT TRUE THEN 'inactive_user'
            WHEN permission_id IS NULL THEN 'unknown_permission'
            WHEN user_id NOT IN (SELECT utilisateur_id FROM utilisateur_roles) THEN 'no_role'
            WHEN through IS NULL THEN 'not_granted'
            ELSE 'granted' END AS reason,
       coalesce(through, []) AS role_ids
FROM checks
"""

TOKEN_IS_VALID = """
SELECT DISTINCT request_id, (s.actif AND u.actif AND s.date_expiration > r.ts) IS TRUE AS valide
FROM api_requests r LEFT JOIN sessions s USING (token) LEFT JOIN utilisateurs u ON u.id = s.utilisateur_id
"""

AUTHENTICATE_REQUESTS = f"""
WITH {AUTH_CHECKS_CTE}
SELECT request_id, {STATUS_EXPR}, outcome, session_id, caller_id AS utilisateur_id, caller_email AS email
FROM (SELECT *, if(gate = 'forbidden', 'ok', gate) AS outcome FROM gated)
WHERE coalesce(operation, '') NOT IN ('register', 'login')
"""

AUTHORIZE_REQUESTS = f"""
WITH {AUTH_CHECKS_CTE}
SELECT request_id, operation, {STATUS_EXPR}, outcome, caller_id AS utilisateur_id, caller_email AS email
FROM (SELECT *, gate AS outcome FROM gated)
"""

SQL_REQUEST_GRANTS = """
WITH guarded AS (
    SELECT DISTINCT request_id, ts, operation, token,
           CASE WHEN operation IN ('list_users', 'get_user') THEN 'read'
                WHEN operation = 'update_user' THEN 'write' WHEN operation = 'delete_user' THEN 'delete' END AS action
    FROM api_requests WHERE coalesce(operation, '') NOT IN ('register', 'login'))
SELECT request_id, operation, if(action IS NULL, NULL, 'users') AS ressource, action,
       s.id AS session_id, utilisateur_id,
       (SELECT list(DISTINCT role_id ORDER BY role_id)
        FROM utilisateur_roles l JOIN role_permissions USING (role_id) JOIN permissions p ON p.id = permission_id
        WHERE l.utilisateur_id = s.utilisateur_id AND p.ressource = 'users' AND p.action = r.action) AS role_ids
FROM guarded r
LEFT JOIN (FROM sessions WHERE actif AND utilisateur_id IN (SELECT id FROM utilisateurs WHERE actif)) s
  ON s.token = r.token AND date_expiration > ts
"""

SQL_ACCESS_FUNCTIONS = f"""
WITH {USER_PERMISSIONS_CTE},
rights AS (SELECT utilisateur_id, list(action) AS actions FROM held WHERE actif AND ressource = 'users' GROUP BY ALL)
SELECT s.id AS session_id, s.utilisateur_id,
       (s.actif AND u.actif AND s.date_expiration > {NOW}) IS TRUE AS valide,
       list_contains(actions, 'read') IS TRUE AS can_read,
       list_contains(actions, 'write') IS TRUE AS can_write,
       list_contains(actions, 'delete') IS TRUE AS can_delete
FROM sessions s LEFT JOIN rights USING (utilisateur_id) LEFT JOIN utilisateurs u ON u.id = s.utilisateur_id
"""

ROUTE_TRAFFIC_REPORT = f"""
WITH {AUTH_CHECKS_CTE}
SELECT date_trunc('hour', ts) AS hour_start,
       if(operation IN ('register', 'login', 'logout', 'profile', 'logs', 'list_users', 'get_user',
                        'update_user', 'delete_user', 'user_permissions'), operation, 'other') AS route,
       count(*) AS requests,
       count(*) FILTER (gate = 'missing_token') AS missing_token,
       count(*) FILTER (gate = 'invalid_token') AS invalid_token,
       count(*) FILTER (gate = 'forbidden') AS forbidden,
       count(DISTINCT caller_id) AS callers
FROM gated GROUP BY ALL
"""

REJECTED_TOKEN_REPORT = """
WITH judged AS (
    SELECT DISTINCT request_id, ts, r.token, s.id AS session_id, s.utilisateur_id,
           CASE WHEN s.id IS NULL THEN 'unknown'
                WHEN s.actif IS NOT TRUE THEN 'revoked'
                WHEN u.actif IS NOT TRUE THEN 'inactive_user'
                WHEN s.date_expiration <= ts THEN 'expired' END AS reason
    FROM api_requests r LEFT JOIN sessions s USING (token) LEFT JOIN utilisateurs u ON u.id = s.utilisateur_id
    WHERE r.token <> '' AND coalesce(operation, '') NOT IN ('register', 'login'))
SELECT min(request_id) AS first_request_id, reason, session_id, utilisateur_id,
       count(*) AS requests, min(ts) AS first_ts, max(ts) AS last_ts
FROM judged WHERE reason IS NOT NULL
GROUP BY token, reason, session_id, utilisateur_id
"""

ADMINISTRATOR_ACTIVITY = f"""
WITH {DECISIONS_CTE},
acts AS (
    SELECT caller_id, caller_email, operation = 'update_user' AS edit, outcome IN ('updated', 'deleted') AS made,
           edit AND verdict = 'ok' AND actif IS NOT TRUE
                AND target_id IN (SELECT id FROM utilisateurs WHERE actif) AS deactivation
    FROM gated
    JOIN (SELECT request_id, outcome FROM updates UNION ALL SELECT request_id, outcome FROM deletions)
    USING (request_id)
    WHERE caller_id IS NOT NULL)
SELECT caller_id AS utilisateur_id, caller_email AS email,
       count(*) FILTER (edit AND made) AS edits_made,
       count(*) FILTER (edit AND NOT made) AS edits_refused,
       count(*) FILTER (deactivation AND made) AS deactivations_made,
       count(*) FILTER (deactivation AND NOT made) AS deactivations_refused,
       count(*) FILTER (NOT edit AND made) AS deletions_made,
       count(*) FILTER (NOT edit AND NOT made) AS deletions_refused
FROM acts GROUP BY ALL
"""

DIRECTORY_EXPOSURE = f"""
WITH answers AS (
    SELECT request_id, true AS is_page, user_ids FROM ({SERVE_USER_PAGES}) WHERE outcome = 'ok'
    UNION ALL
    SELECT request_id, false, [target_id] FROM ({SERVE_USER_DETAILS}) WHERE outcome = 'ok')
SELECT utilisateur_id, email,
       count(*) FILTER (is_page) AS page_requests,
       count(*) FILTER (NOT is_page) AS detail_requests,
       len(flatten(list(user_ids))) AS records_shown,
       len(list_distinct(flatten(list(user_ids)))) AS users_seen,
       users_seen / (SELECT count(*) FROM utilisateurs) AS share_seen
FROM answers JOIN ({AUTHORIZE_REQUESTS}) USING (request_id)
GROUP BY utilisateur_id, email
"""
