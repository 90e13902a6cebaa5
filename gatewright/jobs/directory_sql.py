"""DuckDB SQL reference queries for the jobs in ``directory``."""

from string import ascii_lowercase, ascii_uppercase

from gatewright.jobs.shared_sql import USER_PERMISSIONS_CTE, PROFILES_CTE

USER_PROFILES = f"""
WITH {PROFILES_CTE}
SELECT id, email, nom, prenom, actif, date_creation, roles FROM profiles
"""

PERMISSION_LISTS = f"""
WITH {USER_PERMISSIONS_CTE}
SELECT id AS utilisateur_id,
       coalesce((SELECT list(h.nom ORDER BY ressource, action) FROM held h WHERE h.utilisateur_id = u.id), [])
           AS permissions
FROM utilisateurs u
"""

LIST_USERS = f"{USER_PROFILES} ORDER BY id LIMIT 10"

PAGE_INFO = """
SELECT 1::BIGINT AS page, 10::BIGINT AS page_limit, count(*) AS total, ceil(count(*) / 10)::BIGINT AS total_pages
FROM utilisateurs
"""

FIND_USERS = """
SELECT DISTINCT email_tentative AS email, u.id IS NOT NULL AS found, u.id, nom, prenom, actif
FROM logs_connexion LEFT JOIN utilisateurs u ON u.email = email_tentative
"""

USERS_PER_ROLE = """
SELECT nom AS role,
       (SELECT count(DISTINCT utilisateur_id) FROM utilisateur_roles WHERE role_id = id) AS nombre_utilisateurs
FROM app_roles
ORDER BY 2 DESC, 1
"""

USERS_WITH_ALL_ROLES = f"""
WITH {PROFILES_CTE}
SELECT id, email, ['admin', 'moderator'] AS roles FROM profiles p WHERE list_has_all(p.roles, ['admin', 'moderator'])
"""

CASE_VARIANT_ACCOUNTS = f"""
SELECT id, email, translate(email, '{ascii_uppercase}', '{ascii_lowercase}') AS folded_email,
       count(*) OVER (PARTITION BY folded_email) AS accounts,
       first(id) OVER (PARTITION BY folded_email ORDER BY date_creation NULLS LAST, id) AS oldest_id
FROM utilisateurs
QUALIFY accounts > 1
"""

EXPORT_USER_DOCUMENTS = f"""
WITH {PROFILES_CTE}, {USER_PERMISSIONS_CTE},
lists AS (
    SELECT utilisateur_id AS id,
           list(struct_pack(nom, ressource, action, description) ORDER BY ressource, action) AS granted
    FROM held GROUP BY ALL)
SELECT id,
       to_json(struct_pack(
           "user" := struct_pack(
               id, email, nom, prenom, actif,
               date_creation := strftime(date_creation, '%Y-%m-%dT%H:%M:%S.%gZ'),
               date_modification := strftime(date_modification, '%Y-%m-%dT%H:%M:%S.%gZ'),
               roles := roles),
           permissions := coalesce(granted, [])))::VARCHAR AS document
FROM profiles LEFT JOIN lists USING (id)
"""
