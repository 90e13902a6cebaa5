"""Shared SQL fragments for the DuckDB reference queries that tests compare job output against.

Each ``*_sql`` module defines the expected output of the corresponding job module in straightforward SQL. The
queries read views named after the tables and are not designed to scale. No job runs them.
"""

NOW = "TIMESTAMP '2024-01-30 12:00:00'"
EMAIL = r"'[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'"

STATUS_EXPR = """CASE
    WHEN outcome = 'created' THEN 201
    WHEN outcome IN ('malformed_body', 'missing_fields', 'self_delete') THEN 400
    WHEN outcome IN ('missing_token', 'invalid_token', 'unknown_email', 'bad_password') THEN 401
    WHEN outcome IN ('forbidden', 'inactive') THEN 403
    WHEN outcome = 'not_found' THEN 404
    WHEN outcome = 'duplicate_email' THEN 409
    WHEN outcome = 'invalid' THEN 500
    ELSE 200 END AS status"""

LOGINS_CTE = """logins AS (
    SELECT * FROM logs_connexion
    WHERE succes AND message = 'Connexion réussie' AND utilisateur_id IS NOT NULL AND date_heure IS NOT NULL)"""

USER_PERMISSIONS_CTE = """held AS (
    SELECT DISTINCT u.id AS utilisateur_id, u.email, u.actif,
           p.id AS permission_id, p.nom, p.ressource, p.action, p.description
    FROM permissions p
    JOIN role_permissions g ON g.permission_id = p.id
    JOIN utilisateur_roles l USING (role_id)
    JOIN utilisateurs u ON u.id = l.utilisateur_id)"""

PROFILES_CTE = """profiles AS (
    SELECT u.*, coalesce((SELECT list(r.nom ORDER BY r.nom)
                          FROM utilisateur_roles l JOIN app_roles r ON r.id = l.role_id
                          WHERE l.utilisateur_id = u.id), []) AS roles
    FROM utilisateurs u)"""

REQUESTS_CTE = """bodies AS (
    SELECT DISTINCT *,
           if(operation IN ('register', 'login', 'update_user') AND body <> '', body, '{}') AS content
    FROM api_requests),
objects AS (
    SELECT *, if(json_valid(content), if(json_type(content) = 'OBJECT', content, NULL), NULL) AS doc FROM bodies),
fields AS (
    SELECT *,
           if(json_type(doc, '$.email') = 'VARCHAR', doc ->> '$.email', NULL) AS email,
           if(json_type(doc, '$.password') = 'VARCHAR', doc ->> '$.password', NULL) AS password,
           if(json_type(doc, '$.nom') = 'VARCHAR', doc ->> '$.nom', NULL) AS nom,
           if(json_type(doc, '$.prenom') = 'VARCHAR', doc ->> '$.prenom', NULL) AS prenom,
           if(json_type(doc, '$.actif') = 'BOOLEAN', (doc ->> '$.actif') = 'true', NULL) AS actif
    FROM objects),
requests AS (
    SELECT *,
           CASE WHEN doc IS NULL THEN 'malformed_body'
                WHEN operation IN ('register', 'login')
                     AND (coalesce(email, '') = '' OR coalesce(password, '') = '') THEN 'missing_fields'
                ELSE 'ok' END AS verdict,
           coalesce(greatest(length(rtrim(nom, ' ')), length(rtrim(prenom, ' '))) > 100, false) AS long_name
    FROM fields)"""

AUTH_CHECKS_CTE = f"""{REQUESTS_CTE}, {USER_PERMISSIONS_CTE},
gated AS (
    SELECT r.*, s.id AS session_id, s.utilisateur_id AS caller_id, s.email AS caller_email,
           CASE WHEN r.operation IN ('register', 'login') THEN 'ok'
                WHEN coalesce(r.token, '') = '' THEN 'missing_token'
                WHEN s.id IS NULL THEN 'invalid_token'
                WHEN r.operation IN ('profile', 'logs', 'logout', 'user_permissions') THEN 'ok'
                WHEN EXISTS (SELECT 1 FROM held h
                             WHERE h.utilisateur_id = s.utilisateur_id AND h.ressource = 'users'
                               AND h.action = CASE WHEN r.operation IN ('list_users', 'get_user') THEN 'read'
                                                   WHEN r.operation = 'update_user' THEN 'write'
                                                   WHEN r.operation = 'delete_user' THEN 'delete' END) THEN 'ok'
                ELSE 'forbidden' END AS gate
    FROM requests r
    LEFT JOIN (SELECT s.*, u.email FROM sessions s JOIN utilisateurs u ON u.id = s.utilisateur_id
               WHERE s.actif AND u.actif) s
      ON s.token = if(r.operation IN ('register', 'login'), NULL, nullif(r.token, ''))
     AND s.date_expiration > r.ts)"""

DECISIONS_CTE = f"""{AUTH_CHECKS_CTE},
signup_requests AS (
    SELECT *, verdict = 'ok' AND regexp_full_match(email, {EMAIL}) AND length(email) <= 255 AND NOT long_name AS sound
    FROM requests WHERE operation = 'register'),
signups AS (
    SELECT r.*,
           CASE WHEN verdict <> 'ok' THEN verdict
                WHEN email IN (SELECT email FROM utilisateurs)
                     OR EXISTS (SELECT 1 FROM signup_requests e
                                WHERE e.email = r.email AND e.sound
                                  AND (e.ts, e.request_id) < (r.ts, r.request_id)) THEN 'duplicate_email'
                WHEN NOT sound THEN 'invalid'
                ELSE 'created' END AS outcome
    FROM signup_requests r),
attempts AS (
    SELECT r.*, u.id AS utilisateur_id,
           CASE WHEN verdict <> 'ok' THEN verdict
                WHEN length(r.email) > 255 THEN 'invalid'
                WHEN u.id IS NULL THEN 'unknown_email'
                WHEN u.actif IS NOT TRUE THEN 'inactive'
                WHEN password_hash = salt || '$' || sha256(salt || password) THEN 'ok'
                ELSE 'bad_password' END AS outcome
    FROM requests r
    LEFT JOIN (SELECT *, split_part(password_hash, '$', 1) AS salt FROM utilisateurs) u ON u.email = r.email
    WHERE operation = 'login'),
logouts AS (
    SELECT *, CASE WHEN gate <> 'ok' THEN gate
                   WHEN row_number() OVER (PARTITION BY token, gate ORDER BY ts, request_id) > 1 THEN 'invalid_token'
                   ELSE 'logged_out' END AS outcome
    FROM gated WHERE operation = 'logout'),
updates AS (
    SELECT g.* REPLACE (g.nom[:100] AS nom, g.prenom[:100] AS prenom, u.email AS email),
           CASE WHEN verdict <> 'ok' THEN verdict
                WHEN gate <> 'ok' THEN gate
                WHEN u.id IS NULL THEN 'not_found'
                WHEN long_name THEN 'invalid'
                ELSE 'updated' END AS outcome
    FROM gated g LEFT JOIN utilisateurs u ON u.id = g.target_id
    WHERE operation = 'update_user'),
deletions AS (
    SELECT request_id, target_id, u.email, u.nom, u.prenom,
           CASE WHEN gate <> 'ok' THEN gate
                WHEN target_id = caller_id THEN 'self_delete'
                WHEN u.id IS NULL THEN 'not_found'
                WHEN row_number() OVER (PARTITION BY target_id, gate, target_id = caller_id
                                        ORDER BY ts, request_id) > 1 THEN 'not_found'
                ELSE 'deleted' END AS outcome
    FROM gated g LEFT JOIN utilisateurs u ON u.id = g.target_id
    WHERE operation = 'delete_user'),
gone AS (SELECT target_id FROM deletions WHERE outcome = 'deleted'),
last_updates AS (
    SELECT * FROM updates WHERE outcome = 'updated'
    QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY ts DESC, request_id DESC) = 1),
login_rows AS (
    SELECT request_id, utilisateur_id, email AS email_tentative, ts AS date_heure, outcome = 'ok' AS succes,
           CASE outcome WHEN 'ok' THEN 'Connexion réussie' WHEN 'inactive' THEN 'Compte désactivé'
                        WHEN 'bad_password' THEN 'Mot de passe incorrect' ELSE 'Email inexistant' END AS message
    FROM attempts WHERE outcome IN ('ok', 'inactive', 'bad_password', 'unknown_email')),
audit_rows AS (
    FROM login_rows
    UNION ALL
    SELECT request_id, caller_id, caller_email, ts, true, 'Déconnexion' FROM logouts WHERE outcome = 'logged_out')"""


def null_unless_sql(condition: str, *expressions: str) -> str:
    """Build a select list from ``column`` or ``expression AS column`` items, each null unless ``condition`` is true."""
    items = [expression.rpartition(" AS ") for expression in expressions]
    return ", ".join(
        f"if({condition}, {value or name}, NULL) AS {name.split('.')[-1]}"
        for value, _, name in items
    )
