"""DuckDB reference queries for the jobs in ``roles``."""

from gatewright.jobs.shared_sql import (
    USER_PERMISSIONS_CTE,
    LOGINS_CTE,
    NOW,
    PROFILES_CTE,
)

_CATALOG_DELETES_CTE = """deleted_roles AS (
    SELECT id FROM app_roles WHERE nom IN (SELECT role_nom FROM catalog_changes WHERE kind = 'delete_role')),
deleted_permissions AS (
    SELECT id FROM permissions
    WHERE nom IN (SELECT permission_nom FROM catalog_changes WHERE kind = 'delete_permission')),
remaining_grants AS (
    SELECT DISTINCT * FROM role_permissions
    WHERE role_id NOT IN (FROM deleted_roles) AND permission_id NOT IN (FROM deleted_permissions))"""

ASSIGN_ROLES = """
SELECT assignment_id, q.utilisateur_id, r.id AS role_id,
       CASE WHEN u.id IS NULL THEN 'unknown_user'
            WHEN r.id IS NULL THEN 'unknown_role'
            WHEN l.role_id IS NOT NULL
                 OR row_number() OVER (PARTITION BY u.id, r.id ORDER BY ts, assignment_id) > 1 THEN 'already_held'
            ELSE 'assigned' END AS outcome
FROM (SELECT DISTINCT * FROM role_requests) q
LEFT JOIN utilisateurs u ON u.id = q.utilisateur_id
LEFT JOIN app_roles r ON r.nom = coalesce(q.role_nom, 'user')
LEFT JOIN utilisateur_roles l ON l.utilisateur_id = u.id AND l.role_id = r.id
"""

ROLE_ASSIGNMENT_IMPACT = f"""
WITH {USER_PERMISSIONS_CTE}
SELECT utilisateur_id, permission_id, ressource, action,
       list(DISTINCT assignment_id ORDER BY assignment_id) AS assignment_ids
FROM ({ASSIGN_ROLES}) JOIN role_permissions USING (role_id) JOIN permissions ON id = permission_id
ANTI JOIN held USING (utilisateur_id, permission_id)
WHERE outcome = 'assigned'
GROUP BY ALL
"""

CASCADE_CATALOG_DELETE = f"""
WITH {_CATALOG_DELETES_CTE}
SELECT 'utilisateur_roles' AS table_name, role_id, utilisateur_id AS linked_id, date_assignation
FROM utilisateur_roles WHERE role_id NOT IN (FROM deleted_roles)
UNION ALL
SELECT 'role_permissions', role_id, permission_id, NULL FROM remaining_grants
"""

CATALOG_DELETE_IMPACT = f"""
WITH {USER_PERMISSIONS_CTE}, {_CATALOG_DELETES_CTE}
SELECT utilisateur_id, permission_id, ressource, action,
       if(permission_id IN (FROM deleted_permissions), 'permission_deleted', 'role_deleted') AS cause
FROM held
ANTI JOIN (FROM utilisateur_roles JOIN remaining_grants USING (role_id)) USING (utilisateur_id, permission_id)
WHERE actif
"""

ACCESS_REVIEW = f"""
WITH {PROFILES_CTE}, {USER_PERMISSIONS_CTE}, {LOGINS_CTE},
accounts AS (
    SELECT id, email, actif, roles,
           (SELECT count(*) FROM held WHERE utilisateur_id = p.id) AS permission_count,
           EXISTS (FROM held WHERE utilisateur_id = p.id AND ressource = 'users'
                                   AND action IN ('write', 'delete')) AS privileged,
           (SELECT count(*) FROM sessions s
            WHERE utilisateur_id = p.id AND s.actif AND date_expiration > {NOW}) AS open_sessions,
           (SELECT max(date_heure) FROM logins WHERE utilisateur_id = p.id AND date_heure <= {NOW}) AS last_login
    FROM profiles p)
SELECT *, actif IS TRUE AND (last_login IS NULL OR last_login < {NOW} - INTERVAL 30 DAY) AS dormant FROM accounts
"""

PERMISSION_HOLDERS = f"""
WITH {USER_PERMISSIONS_CTE}
SELECT id AS permission_id, ressource, action,
       (SELECT count(DISTINCT role_id) FROM role_permissions g WHERE g.permission_id = id) AS granting_roles,
       (SELECT count(*) FROM held h WHERE h.permission_id = id) AS holders,
       (SELECT count(*) FROM held h WHERE h.permission_id = id AND actif) AS active_holders
FROM permissions
"""

REDUNDANT_ROLE_ASSIGNMENTS = """
WITH paths AS (FROM utilisateur_roles JOIN role_permissions USING (role_id)),
needed AS (
    FROM paths a ANTI JOIN paths b
      ON a.utilisateur_id = b.utilisateur_id AND a.permission_id = b.permission_id AND a.role_id <> b.role_id)
SELECT utilisateur_id, role_id,
       (SELECT count(DISTINCT permission_id) FROM role_permissions g WHERE g.role_id = l.role_id) AS permission_count
FROM utilisateur_roles l ANTI JOIN needed USING (utilisateur_id, role_id)
"""

ROLE_OVERLAP = """
WITH sets AS (
    SELECT nom,
           coalesce((SELECT list(utilisateur_id) FROM utilisateur_roles WHERE role_id = id), []) AS members,
           coalesce((SELECT list(DISTINCT permission_id) FROM role_permissions WHERE role_id = id), []) AS grants
    FROM app_roles)
SELECT a.nom AS role_a, b.nom AS role_b,
       len(list_intersect(a.members, b.members)) AS shared_members,
       len(list_intersect(a.grants, b.grants)) AS shared_permissions,
       shared_members / greatest(len(a.members) + len(b.members) - shared_members, 1) AS member_similarity,
       shared_permissions / greatest(len(a.grants) + len(b.grants) - shared_permissions, 1) AS permission_similarity
FROM sets a JOIN sets b ON a.nom < b.nom
WHERE shared_members + shared_permissions > 0
"""

GRANT_USAGE = """
SELECT g.role_id, g.permission_id,
       count(DISTINCT l.utilisateur_id) AS members,
       count(DISTINCT c.utilisateur_id) AS using_members,
       count(DISTINCT c.check_id) AS uses,
       max(c.ts) AS last_used
FROM role_permissions g
LEFT JOIN permissions p ON p.id = g.permission_id
LEFT JOIN (FROM utilisateur_roles WHERE utilisateur_id IN (SELECT id FROM utilisateurs WHERE actif)) l USING (role_id)
LEFT JOIN permission_checks c
  ON c.utilisateur_id = l.utilisateur_id AND c.ressource = p.ressource AND c.action = p.action
GROUP BY ALL
"""

FREQUENT_ROLE_BUNDLES = """
WITH RECURSIVE everyone AS (SELECT count(DISTINCT utilisateur_id) FROM utilisateur_roles),
bundles (role_ids, users) AS (
    SELECT [role_id], list(utilisateur_id) FROM utilisateur_roles GROUP BY role_id
    UNION ALL
    SELECT list_append(role_ids, role_id), list(utilisateur_id)
    FROM (SELECT role_ids, unnest(users) AS utilisateur_id FROM bundles) JOIN utilisateur_roles USING (utilisateur_id)
    WHERE role_id > role_ids[-1]
    GROUP BY role_ids, role_id
    HAVING count(*) >= 2 AND count(*) * 50 >= (FROM everyone))
SELECT role_ids, len(role_ids)::INT AS bundle_size, len(users) AS holders, len(users) / (FROM everyone) AS share
FROM bundles WHERE len(role_ids) >= 2
"""
