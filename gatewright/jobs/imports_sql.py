"""DuckDB reference queries for the jobs in ``imports``. Generated ids are excluded.

The schema constraints are deliberately duplicated here so that tests catch a mistake in either definition.
"""

from gatewright.jobs.shared_sql import EMAIL, NOW

_DUMP_LINES_CTE = r"""rules (table_name, position, column_name, kind, required, max_length, parent) AS (VALUES
    ('utilisateurs', 1, 'id', 'id', true, NULL, NULL),
    ('utilisateurs', 2, 'email', 'text', true, 255, NULL),
    ('utilisateurs', 3, 'password_hash', 'text', true, 255, NULL),
    ('utilisateurs', 4, 'nom', 'text', false, 100, NULL),
    ('utilisateurs', 5, 'prenom', 'text', false, 100, NULL),
    ('utilisateurs', 6, 'actif', 'flag', false, NULL, NULL),
    ('utilisateurs', 7, 'date_creation', 'time', false, NULL, NULL),
    ('utilisateurs', 8, 'date_modification', 'time', false, NULL, NULL),
    ('app_roles', 1, 'id', 'id', true, NULL, NULL),
    ('app_roles', 2, 'nom', 'text', true, 100, NULL),
    ('app_roles', 3, 'description', 'text', false, NULL, NULL),
    ('app_roles', 4, 'date_creation', 'time', false, NULL, NULL),
    ('permissions', 1, 'id', 'id', true, NULL, NULL),
    ('permissions', 2, 'nom', 'text', true, 100, NULL),
    ('permissions', 3, 'ressource', 'text', true, 100, NULL),
    ('permissions', 4, 'action', 'text', true, 100, NULL),
    ('permissions', 5, 'description', 'text', false, NULL, NULL),
    ('utilisateur_roles', 1, 'utilisateur_id', 'id', true, NULL, 'utilisateurs'),
    ('utilisateur_roles', 2, 'role_id', 'id', true, NULL, 'app_roles'),
    ('utilisateur_roles', 3, 'date_assignation', 'time', false, NULL, NULL),
    ('role_permissions', 1, 'role_id', 'id', true, NULL, 'app_roles'),
    ('role_permissions', 2, 'permission_id', 'id', true, NULL, 'permissions'),
    ('sessions', 1, 'id', 'id', true, NULL, NULL),
    ('sessions', 2, 'utilisateur_id', 'id', true, NULL, 'utilisateurs'),
    ('sessions', 3, 'token', 'text', true, 255, NULL),
    ('sessions', 4, 'date_creation', 'time', false, NULL, NULL),
    ('sessions', 5, 'date_expiration', 'time', true, NULL, NULL),
    ('sessions', 6, 'actif', 'flag', false, NULL, NULL),
    ('logs_connexion', 1, 'id', 'id', true, NULL, NULL),
    ('logs_connexion', 2, 'utilisateur_id', 'id', false, NULL, 'utilisateurs'),
    ('logs_connexion', 3, 'email_tentative', 'text', true, 255, NULL),
    ('logs_connexion', 4, 'date_heure', 'time', false, NULL, NULL),
    ('logs_connexion', 5, 'adresse_ip', 'text', false, 45, NULL),
    ('logs_connexion', 6, 'user_agent', 'text', false, NULL, NULL),
    ('logs_connexion', 7, 'succes', 'flag', true, NULL, NULL),
    ('logs_connexion', 8, 'message', 'text', false, NULL, NULL)),
objects AS (
    SELECT line_id, table_name, if(json_valid(line), if(json_type(line) = 'OBJECT', line, NULL), NULL) AS doc
    FROM dump_lines),
raw_cells AS (
    SELECT line_id, rules.*, doc ->> column_name AS value, json_type(doc, column_name) AS json_kind,
           value IS NULL OR CASE kind
               WHEN 'id' THEN json_kind IN ('BIGINT', 'UBIGINT') AND try_cast(value AS BIGINT) IS NOT NULL
               WHEN 'flag' THEN json_kind = 'BOOLEAN'
               WHEN 'text' THEN json_kind = 'VARCHAR'
               ELSE regexp_full_match(value, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?')
                    AND try_cast(value AS TIMESTAMP) IS NOT NULL END AS fits
    FROM objects JOIN rules USING (table_name)),
verdicts AS (
    SELECT *, CASE WHEN coalesce(table_name, '') NOT IN (SELECT table_name FROM rules) THEN 'unknown_table'
                   WHEN doc IS NULL THEN 'malformed'
                   WHEN line_id IN (SELECT line_id FROM raw_cells WHERE NOT fits) THEN 'bad_type'
                   ELSE 'loaded' END AS verdict
    FROM objects),
loaded AS (FROM verdicts WHERE verdict = 'loaded'),
cells AS (FROM raw_cells SEMI JOIN loaded USING (line_id))"""

_VALIDATION_CTE = f"""{_DUMP_LINES_CTE},
bad_emails AS (
    SELECT line_id, try_cast(doc ->> 'id' AS BIGINT) AS id, doc ->> 'email' AS email
    FROM loaded WHERE table_name = 'utilisateurs' AND NOT regexp_full_match(email, {EMAIL})),
bad_columns AS (
    SELECT line_id, table_name, column_name, if(value IS NULL, 'not_null', 'too_long') AS rule
    FROM cells WHERE (required AND value IS NULL) OR length(rtrim(value, ' ')) > max_length),
sound AS (FROM loaded ANTI JOIN bad_emails USING (line_id) ANTI JOIN bad_columns USING (line_id)),
unique_keys (table_name, key_columns) AS (VALUES
    ('utilisateurs', 'id'), ('utilisateurs', 'email'), ('app_roles', 'id'), ('app_roles', 'nom'),
    ('permissions', 'id'), ('permissions', 'nom'), ('permissions', 'ressource,action'),
    ('utilisateur_roles', 'utilisateur_id,role_id'), ('role_permissions', 'role_id,permission_id'),
    ('sessions', 'id'), ('sessions', 'token'), ('logs_connexion', 'id')),
key_values AS (
    SELECT line_id, table_name, key_columns, list(value ORDER BY position) AS key_value,
           list(coalesce(value[:max_length], value) ORDER BY position) AS stored_value
    FROM cells JOIN unique_keys USING (table_name)
    WHERE list_contains(string_split(key_columns, ','), column_name)
    GROUP BY ALL HAVING count(value) = count(*))"""

LOAD_DUMP = f"""
WITH {_DUMP_LINES_CTE},
firsts AS (
    SELECT line_id, first(value ORDER BY position)::BIGINT AS first_key,
           (first(value ORDER BY position) FILTER (kind = 'time'))::TIMESTAMP AS first_time
    FROM cells GROUP BY line_id)
SELECT line_id, table_name, verdict, first_key, first_time FROM verdicts LEFT JOIN firsts USING (line_id)
"""

CHECK_EMAIL_FORMAT = f"WITH {_VALIDATION_CTE} SELECT * FROM bad_emails"

CHECK_COLUMNS = f"WITH {_VALIDATION_CTE} SELECT * FROM bad_columns"

CHECK_UNIQUE_KEYS = f"""
WITH {_VALIDATION_CTE}
SELECT table_name, key_columns, min(line_id) AS first_line_id, max(line_id) AS last_line_id, count(*) AS copies
FROM key_values GROUP BY table_name, key_columns, key_value HAVING copies > 1
"""

CHECK_FOREIGN_KEYS = f"""
WITH {_DUMP_LINES_CTE}
SELECT line_id, table_name, column_name, try_cast(value AS BIGINT) AS missing_id
FROM cells c ANTI JOIN cells p ON p.table_name = c.parent AND p.column_name = 'id' AND p.value = c.value
WHERE parent IS NOT NULL AND value IS NOT NULL
"""

RESTORE_VALID_SNAPSHOT = f"""
WITH {_VALIDATION_CTE},
duplicates AS (
    SELECT line_id FROM key_values SEMI JOIN sound USING (line_id)
    QUALIFY row_number() OVER (PARTITION BY table_name, key_columns, stored_value ORDER BY line_id) > 1),
surviving AS (FROM cells SEMI JOIN sound USING (line_id) ANTI JOIN duplicates USING (line_id)),
parentless AS (
    SELECT line_id
    FROM surviving c ANTI JOIN surviving p ON p.table_name = c.parent AND p.column_name = 'id' AND p.value = c.value
    WHERE parent IS NOT NULL AND value IS NOT NULL)
SELECT line_id, table_name,
       CASE WHEN verdict <> 'loaded' THEN 'unreadable'
            WHEN line_id NOT IN (SELECT line_id FROM sound) THEN 'invalid'
            WHEN line_id IN (FROM duplicates) THEN 'duplicate'
            WHEN line_id IN (FROM parentless) THEN if(table_name = 'logs_connexion', 'detached', 'orphan')
            ELSE 'kept' END AS verdict
FROM verdicts
"""

APPEND_LOG_ROWS = f"""
WITH {_VALIDATION_CTE}
SELECT line_id,
       if((doc ->> 'utilisateur_id') IS NULL, NULL, u.id) AS utilisateur_id,
       (doc ->> 'email_tentative')[:255] AS email_tentative,
       if(json_exists(doc, 'date_heure'), (doc ->> 'date_heure')::TIMESTAMP, {NOW}) AS date_heure,
       (doc ->> 'adresse_ip')[:45] AS adresse_ip,
       doc ->> 'user_agent' AS user_agent,
       (doc ->> 'succes')::BOOLEAN AS succes,
       doc ->> 'message' AS message
FROM sound LEFT JOIN utilisateurs u ON u.email = (doc ->> 'email_tentative')
WHERE table_name = 'logs_connexion'
"""

MERGE_IMPORTED_USERS = f"""
WITH {_VALIDATION_CTE},
winners AS (
    SELECT doc ->> 'email' AS email, (doc ->> 'nom')[:100] AS nom, (doc ->> 'prenom')[:100] AS prenom,
           (doc ->> 'actif')::BOOLEAN AS actif, (doc ->> 'date_modification')::TIMESTAMP AS date_modification
    FROM sound WHERE table_name = 'utilisateurs'
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY date_modification DESC NULLS LAST, line_id DESC) = 1)
SELECT email,
       CASE WHEN u.id IS NULL THEN 'inserted'
            WHEN w.date_modification > coalesce(u.date_modification, '-infinity') THEN 'updated'
            ELSE 'unchanged' END AS effect,
       u.id AS stored_id,
       if(effect = 'unchanged', u.nom, w.nom) AS nom,
       if(effect = 'unchanged', u.prenom, w.prenom) AS prenom,
       if(effect = 'unchanged', u.actif, w.actif) AS actif,
       if(effect = 'unchanged', u.date_modification, w.date_modification) AS date_modification
FROM utilisateurs u FULL JOIN winners w USING (email)
"""
