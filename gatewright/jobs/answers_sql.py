"""DuckDB SQL reference queries for the jobs in ``answers``."""

from gatewright.jobs.shared_sql import (
    DECISIONS_CTE,
    AUTH_CHECKS_CTE,
    PROFILES_CTE,
    REQUESTS_CTE,
    STATUS_EXPR,
    null_unless_sql,
)

_OK = "outcome = 'ok'"

INGEST_REQUESTS = f"""
WITH {REQUESTS_CTE}
SELECT request_id, ts, operation, verdict, email, coalesce(password <> '', false) AS has_password, nom, prenom, actif
FROM requests
"""

SERVE_PROFILES = f"""
WITH {AUTH_CHECKS_CTE}, {PROFILES_CTE}
SELECT request_id, {STATUS_EXPR}, outcome, id, email, nom, prenom, actif, date_creation, roles
FROM (SELECT request_id, caller_id, gate AS outcome FROM gated WHERE operation = 'profile')
LEFT JOIN profiles ON id = caller_id
"""

SERVE_LOGIN_HISTORY = f"""
WITH {AUTH_CHECKS_CTE},
histories AS (
    SELECT utilisateur_id AS caller_id, list(id ORDER BY date_heure DESC NULLS FIRST, id DESC)[:50] AS ids
    FROM logs_connexion GROUP BY ALL)
SELECT request_id, {STATUS_EXPR}, outcome, caller_id AS utilisateur_id, if({_OK}, coalesce(ids, []), NULL) AS log_ids
FROM (SELECT request_id, caller_id, gate AS outcome FROM gated WHERE operation = 'logs')
LEFT JOIN histories USING (caller_id)
"""

SERVE_USER_PAGES = rf"""
WITH {AUTH_CHECKS_CTE},
asked AS (
    SELECT request_id, gate, '^[ \t\n\v\f\r]*([+-]?[0-9]+)' AS number,
           coalesce(nullif(try_cast(regexp_extract(query_page, number, 1) AS HUGEINT), 0), 1) AS p,
           coalesce(nullif(try_cast(regexp_extract(query_limit, number, 1) AS HUGEINT), 0), 10) AS n,
           CASE WHEN gate <> 'ok' THEN gate
                WHEN least(p, n) < 0 OR greatest(p, n) > 2147483647 THEN 'invalid'
                ELSE 'ok' END AS outcome
    FROM gated WHERE operation = 'list_users'),
pages AS (
    SELECT request_id, outcome, {null_unless_sql(_OK, "p::BIGINT AS page", "n::BIGINT AS page_limit")},
           if({_OK}, (SELECT count(*) FROM utilisateurs), NULL) AS total
    FROM asked),
numbered AS (SELECT id, row_number() OVER (ORDER BY id) AS position FROM utilisateurs)
SELECT request_id, {STATUS_EXPR}, outcome, page, page_limit, total, ceil(total / page_limit)::BIGINT AS total_pages,
       if({_OK}, coalesce((SELECT list(id ORDER BY id) FROM numbered
                           WHERE position > (page - 1) * page_limit AND position <= page * page_limit), []),
          NULL) AS user_ids
FROM pages
"""

# The full JSON response for each accepted page request, equal to the written parts combined.
USER_PAGE_ANSWERS = f"""
WITH {PROFILES_CTE},
accepted AS (FROM ({SERVE_USER_PAGES}) WHERE {_OK}),
listed AS (
    SELECT request_id, list(struct_pack(id, email, nom, prenom, actif,
                                        date_creation := strftime(date_creation, '%Y-%m-%dT%H:%M:%S.%gZ'),
                                        roles := roles) ORDER BY id) AS users
    FROM (SELECT request_id, unnest(user_ids) AS id FROM accepted) JOIN profiles USING (id) GROUP BY ALL)
SELECT request_id,
       json_object('users', coalesce(users, []), 'pagination',
                   json_object('page', page, 'limit', page_limit, 'total', total, 'totalPages', total_pages))::VARCHAR
           AS answer
FROM accepted LEFT JOIN listed USING (request_id)
"""

SERVE_USER_DETAILS = f"""
WITH {AUTH_CHECKS_CTE}, {PROFILES_CTE},
decided AS (
    SELECT request_id, target_id, p.*, if(gate = 'ok' AND p.id IS NULL, 'not_found', gate) AS outcome
    FROM gated LEFT JOIN profiles p ON p.id = target_id WHERE operation = 'get_user')
SELECT request_id, {STATUS_EXPR}, outcome, target_id,
       {null_unless_sql(_OK, "email", "nom", "prenom", "actif", "date_creation", "date_modification", "roles")}
FROM decided
"""

SERVE_PERMISSION_LISTS = f"""
WITH {AUTH_CHECKS_CTE},
lists AS (SELECT utilisateur_id, list(nom ORDER BY ressource, action) AS names FROM held GROUP BY ALL)
SELECT request_id, {STATUS_EXPR}, outcome, target_id, if({_OK}, coalesce(names, []), NULL) AS permissions
FROM (SELECT request_id, target_id, gate AS outcome FROM gated WHERE operation = 'user_permissions')
LEFT JOIN lists ON utilisateur_id = target_id
"""

SERVE_CHANGE_ANSWERS = f"""
WITH {DECISIONS_CTE},
changes AS (
    SELECT request_id, operation, outcome, 0 AS id, email, nom[:100] AS nom, prenom[:100] AS prenom, actif, ts
    FROM signups
    UNION ALL SELECT request_id, operation, outcome, target_id, email, nom, prenom, actif, ts FROM updates
    UNION ALL SELECT request_id, 'delete_user', outcome, target_id, email, nom, prenom, NULL, NULL FROM deletions),
described AS (
    SELECT *, struct_pack(id, email, nom, prenom) AS who, strftime(ts, '%Y-%m-%dT%H:%M:%S.%gZ') AS moment FROM changes)
SELECT request_id, operation, {STATUS_EXPR},
       CASE outcome
           WHEN 'created' THEN json_object('message', 'Utilisateur créé avec succès',
                                           'user', struct_insert(who, date_creation := moment))
           WHEN 'updated' THEN json_object('message', 'Utilisateur mis à jour',
                                           'user', struct_insert(who, actif := actif, date_modification := moment))
           WHEN 'deleted' THEN json_object('message', 'Utilisateur supprimé', 'user', who)
           WHEN 'missing_fields' THEN json_object('error', 'Email et mot de passe requis')
           WHEN 'duplicate_email' THEN json_object('error', 'Email déjà utilisé')
           WHEN 'missing_token' THEN json_object('error', 'Token manquant')
           WHEN 'invalid_token' THEN json_object('error', 'Token invalide ou expiré')
           WHEN 'forbidden' THEN json_object('error', 'Permission refusée')
           WHEN 'not_found' THEN json_object('error', 'Utilisateur non trouvé')
           WHEN 'self_delete' THEN json_object('error', 'Vous ne pouvez pas supprimer votre propre compte')
           WHEN 'invalid' THEN json_object('error', 'Erreur serveur')
       END::VARCHAR AS answer
FROM described
"""
