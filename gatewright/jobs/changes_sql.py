"""DuckDB SQL reference queries for the jobs in ``changes``. Generated ids and tokens are excluded."""

from gatewright.jobs.answers_sql import SERVE_USER_DETAILS, SERVE_USER_PAGES
from gatewright.jobs.shared_sql import DECISIONS_CTE, STATUS_EXPR, null_unless_sql

REGISTER_USERS = f"""
WITH {DECISIONS_CTE}
SELECT request_id, {STATUS_EXPR}, outcome,
       {null_unless_sql("outcome = 'created'", "email", "nom[:100] AS nom", "prenom[:100] AS prenom", "ts AS date_creation")}
FROM signups
"""

LOGIN_USERS = f"""
WITH {DECISIONS_CTE}
SELECT request_id, {STATUS_EXPR}, outcome,
       if(outcome IN ('inactive', 'bad_password', 'ok'), utilisateur_id, NULL) AS utilisateur_id,
       if(outcome = 'ok', ts + INTERVAL 24 HOUR, NULL) AS date_expiration
FROM attempts
"""

LOGOUT_SESSIONS = f"""
WITH {DECISIONS_CTE}
SELECT request_id, {STATUS_EXPR}, outcome,
       {null_unless_sql("outcome = 'logged_out'", "session_id", "caller_id AS utilisateur_id")}
FROM logouts
"""

SERVE_ACCESS_ANSWERS = f"""
WITH {DECISIONS_CTE},
reads AS (
    SELECT request_id, gate AS outcome FROM gated WHERE operation IN ('profile', 'logs', 'user_permissions')
    UNION ALL SELECT request_id, outcome FROM ({SERVE_USER_PAGES})
    UNION ALL SELECT request_id, outcome FROM ({SERVE_USER_DETAILS})),
answered AS (
    SELECT request_id, outcome, utilisateur_id FROM attempts
    UNION ALL SELECT request_id, outcome, NULL FROM logouts
    UNION ALL SELECT request_id, outcome, NULL FROM reads WHERE outcome <> 'ok')
SELECT request_id, operation, {STATUS_EXPR},
       CASE outcome
           WHEN 'ok' THEN json_object('message', 'Connexion réussie', 'token', '',
                                      'user', struct_pack(id, email, nom, prenom),
                                      'expiresAt', strftime(ts + INTERVAL 24 HOUR, '%Y-%m-%dT%H:%M:%S.%gZ'))
           WHEN 'logged_out' THEN json_object('message', 'Déconnexion réussie')
           WHEN 'missing_fields' THEN json_object('error', 'Email et mot de passe requis')
           WHEN 'unknown_email' THEN json_object('error', 'Email ou mot de passe incorrect')
           WHEN 'bad_password' THEN json_object('error', 'Email ou mot de passe incorrect')
           WHEN 'inactive' THEN json_object('error', 'Compte désactivé')
           WHEN 'missing_token' THEN json_object('error', 'Token manquant')
           WHEN 'invalid_token' THEN json_object('error', 'Token invalide ou expiré')
           WHEN 'forbidden' THEN json_object('error', 'Permission refusée')
           WHEN 'not_found' THEN json_object('error', 'Utilisateur non trouvé')
           WHEN 'invalid' THEN json_object('error', 'Erreur serveur')
       END::VARCHAR AS answer
FROM answered
JOIN (SELECT DISTINCT request_id, operation, ts FROM api_requests) USING (request_id)
LEFT JOIN utilisateurs ON id = utilisateur_id
"""

UPDATE_USERS = f"""
WITH {DECISIONS_CTE}
SELECT request_id, {STATUS_EXPR}, outcome, target_id,
       {null_unless_sql("outcome = 'updated'", "email", "nom", "prenom", "actif", "ts AS date_modification")}
FROM updates
"""

DELETE_USERS = f"""
WITH {DECISIONS_CTE}
SELECT request_id, {STATUS_EXPR}, outcome, target_id, {null_unless_sql("outcome = 'deleted'", "email", "nom", "prenom")}
FROM deletions
"""

AUDIT_EVENTS = f"""
WITH {DECISIONS_CTE}
SELECT request_id, utilisateur_id, email_tentative, date_heure,
       NULL::VARCHAR AS adresse_ip, NULL::VARCHAR AS user_agent, succes, message
FROM audit_rows
"""

APPLY_REQUEST_BATCH = f"""
WITH {DECISIONS_CTE},
counts (table_name, rows_before, inserted, updated, deleted) AS (
    SELECT 'utilisateurs',
           (SELECT count(*) FROM utilisateurs),
           (SELECT count(*) FROM signups WHERE outcome = 'created'),
           (SELECT count(*) FROM utilisateurs u JOIN last_updates e ON e.target_id = u.id
            WHERE u.id NOT IN (FROM gone)
              AND (u.nom, u.prenom, u.actif, u.date_modification) IS DISTINCT FROM (e.nom, e.prenom, e.actif, e.ts)),
           (SELECT count(*) FROM gone)
    UNION ALL
    SELECT 'utilisateur_roles',
           (SELECT count(*) FROM utilisateur_roles),
           (SELECT count(*) FROM signups WHERE outcome = 'created' AND 'user' IN (SELECT nom FROM app_roles)),
           0,
           (SELECT count(*) FROM utilisateur_roles WHERE utilisateur_id IN (FROM gone))
    UNION ALL
    SELECT 'sessions',
           (SELECT count(*) FROM sessions),
           (SELECT count(*) FROM attempts WHERE outcome = 'ok'),
           (SELECT count(*) FROM logouts WHERE outcome = 'logged_out' AND caller_id NOT IN (FROM gone)),
           (SELECT count(*) FROM sessions WHERE utilisateur_id IN (FROM gone))
           + (SELECT count(*) FROM attempts WHERE outcome = 'ok' AND utilisateur_id IN (FROM gone))
    UNION ALL
    SELECT 'logs_connexion',
           (SELECT count(*) FROM logs_connexion),
           (SELECT count(*) FROM audit_rows),
           (SELECT count(*) FROM logs_connexion WHERE utilisateur_id IN (FROM gone)),
           0)
SELECT *, rows_before + inserted - deleted AS rows_after FROM counts
"""

CASCADE_USER_DELETE = f"""
WITH {DECISIONS_CTE}
SELECT * FROM (
    SELECT 'utilisateur_roles' AS table_name, utilisateur_id, role_id AS row_id, 'removed' AS effect,
           NULL::VARCHAR AS email_tentative
    FROM utilisateur_roles
    UNION ALL SELECT 'sessions', utilisateur_id, id, 'removed', NULL FROM sessions
    UNION ALL SELECT 'logs_connexion', utilisateur_id, id, 'detached', email_tentative FROM logs_connexion)
WHERE utilisateur_id IN (FROM gone)
"""

USER_CHANGE_HISTORY = f"""
WITH {DECISIONS_CTE},
states AS (
    SELECT id, NULL::BIGINT AS request_id, nom, prenom, actif, date_modification AS valid_from FROM utilisateurs
    UNION ALL
    SELECT target_id, request_id, nom, prenom, actif, ts FROM updates WHERE outcome = 'updated'),
versions AS (
    FROM states
    WINDOW w AS (PARTITION BY id ORDER BY request_id IS NOT NULL, valid_from, request_id)
    QUALIFY request_id IS NULL OR lag((nom, prenom, actif)) OVER w IS DISTINCT FROM (nom, prenom, actif))
SELECT id, (row_number() OVER w - 1)::INT AS version, request_id, nom, prenom, actif, valid_from,
       lead(valid_from) OVER w AS valid_to
FROM versions
WINDOW w AS (PARTITION BY id ORDER BY request_id IS NOT NULL, valid_from, request_id)
"""

ACCIDENTAL_LOCKOUTS = f"""
WITH {DECISIONS_CTE}
SELECT u.id, u.email, request_id, ts, caller_id AS edited_by
FROM utilisateurs u JOIN last_updates e ON e.target_id = u.id
WHERE u.actif AND NOT json_exists(e.doc, '$.actif')
"""
