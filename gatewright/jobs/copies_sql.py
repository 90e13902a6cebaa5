"""DuckDB SQL reference queries for the jobs in ``copies``."""

from gatewright.operators.comparison import ACCESS_TABLES
from gatewright.schema import Table


def _build_user_permissions_sql(suffix: str) -> str:
    return f"""
    SELECT utilisateur_id, ressource, action, email, min(p.nom) AS permission,
           list(DISTINCT role_id ORDER BY role_id) AS role_ids
    FROM utilisateurs{suffix} u
    JOIN utilisateur_roles{suffix} ON utilisateur_id = u.id
    JOIN role_permissions{suffix} USING (role_id)
    JOIN permissions{suffix} p ON p.id = permission_id
    GROUP BY ALL"""


def _changes(table: Table) -> str:
    join_keys = ", ".join(table.primary_key)
    diff_exprs = [
        f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
        for name in sorted(table.columns)
    ]
    return f"""
    SELECT '{table.name}' AS table_name, [{join_keys}] AS row_key,
           CASE WHEN a.present IS NULL THEN 'inserted' WHEN b.present IS NULL THEN 'deleted'
                ELSE 'updated' END AS effect,
           list_filter([{", ".join(diff_exprs)}], lambda name: name IS NOT NULL AND a.present AND b.present)
               AS changed_columns
    FROM (SELECT DISTINCT *, true AS present FROM {table.name}) a
    FULL JOIN (SELECT DISTINCT *, true AS present FROM {table.name}_later) b USING ({join_keys})"""


COMPARE_SNAPSHOTS = f"""
WITH earlier AS ({_build_user_permissions_sql("")}), later AS ({_build_user_permissions_sql("_later")})
SELECT utilisateur_id, ressource, action, change, email, permission, role_ids FROM (
    SELECT *, 'gained' AS change FROM later ANTI JOIN earlier USING (utilisateur_id, ressource, action)
    UNION ALL
    SELECT *, 'lost' FROM earlier ANTI JOIN later USING (utilisateur_id, ressource, action))
"""

SNAPSHOT_CHANGE_FEED = f"""
FROM ({" UNION ALL ".join(map(_changes, ACCESS_TABLES))}) WHERE effect <> 'updated' OR len(changed_columns) > 0
"""

# The non-pseudonymized columns of ``pseudonymize_snapshot``: the rows and join relationships the copy preserves.
KEPT_JOINS = """
SELECT table_name, id, utilisateur_id, (SELECT min(u.id) FROM utilisateurs u WHERE u.email = t.email) AS email_user_id
FROM (SELECT 'utilisateurs' AS table_name, id, NULL::BIGINT AS utilisateur_id, email FROM utilisateurs
      UNION ALL SELECT 'sessions', id, utilisateur_id, NULL FROM sessions
      UNION ALL SELECT 'logs_connexion', id, utilisateur_id, email_tentative FROM logs_connexion) t
"""
