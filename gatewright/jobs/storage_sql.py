"""DuckDB reference queries for the jobs in ``storage``."""

from gatewright.jobs.shared_sql import EMAIL, NOW
from gatewright.schema import STORED_TABLES, STRING

_COLUMN_PROFILES = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
           count(*) - count({field.name}) AS null_count, count(DISTINCT {field.name}) AS distinct_count,
           {f"coalesce(sum(length({field.name})), 0)" if field.type == STRING else "NULL"}::BIGINT AS characters
    FROM {table.name}""" for table in STORED_TABLES for field in table.fields)

_ORPHAN_FILTER = (
    "WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent})"
)


def _build_duplicate_key_sql(key: tuple[str, ...]) -> str:
    """Build a SQL filter for duplicates of ``key``. Keys containing a null are never treated as duplicates."""
    not_null_filter = " AND ".join(f"{column} IS NOT NULL" for column in key)
    return f"WHERE {not_null_filter} QUALIFY row_number() OVER (PARTITION BY {', '.join(key)}) > 1"


_VIOLATIONS = [
    (
        "utilisateurs",
        "email_format",
        "email",
        f"WHERE NOT regexp_full_match(email, {EMAIL})",
    ),
    *[
        (t.name, "not_null", f.name, f"WHERE {f.name} IS NULL")
        for t in STORED_TABLES
        for f in t.fields
        if f.required
    ],
    *[
        (
            table.name,
            "too_long",
            field.name,
            f"WHERE length(rtrim({field.name}, ' ')) > {field.max_length}",
        )
        for table in STORED_TABLES
        for field in table.fields
        if field.max_length
    ],
    *[
        (table.name, "unique", ",".join(key), _build_duplicate_key_sql(key))
        for table in STORED_TABLES
        for key in table.unique_keys
    ],
    *[
        (
            table.name,
            "foreign_key",
            key.column,
            _ORPHAN_FILTER.format(column=key.column, parent=key.parent.name),
        )
        for table in STORED_TABLES
        for key in table.foreign_keys
    ],
]

CHECK_SNAPSHOT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule, '{columns}' AS "columns", count(*) AS violations
    FROM (FROM {table} {violation_filter})"""
    for table, rule, columns, violation_filter in _VIOLATIONS
)

SNAPSHOT_ROUND_TRIP = (
    f"SELECT unnest(['parquet', 'csv', 'json']) AS format, * FROM ({_COLUMN_PROFILES})"
)

BUCKET_USER_TABLES = """
SELECT id IN (SELECT id FROM utilisateurs) AS stored,
       (SELECT count(*) FROM utilisateur_roles WHERE utilisateur_id = id) AS role_links, count(*) AS users
FROM (SELECT id FROM utilisateurs UNION SELECT utilisateur_id FROM utilisateur_roles)
GROUP BY 1, 2
"""

INDEX_LOOKUP_KEYS = """
SELECT table_name, lookup_key, part, count(*) AS row_count, count(DISTINCT value) AS distinct_keys
FROM (SELECT 'utilisateurs' AS table_name, 'email' AS lookup_key, 'all' AS part, email AS value FROM utilisateurs
      UNION ALL SELECT 'sessions', 'token', strftime(date_expiration, '%Y-%m-%d'), token FROM sessions)
GROUP BY ALL
"""

ARCHIVE_LOGIN_LOG = """
SELECT coalesce(strftime(date_heure, '%Y-%m-%d'), 'undated') AS jour, count(*) AS row_count,
       count(*) FILTER (NOT succes) AS failures, min(id) AS first_id, max(id) AS last_id
FROM logs_connexion GROUP BY ALL
"""

PURGE_DEAD_SESSIONS = f"""
SELECT s.id, utilisateur_id,
       CASE WHEN s.actif IS NOT TRUE THEN 'revoked'
            WHEN date_expiration <= {NOW} THEN 'expired'
            WHEN u.id IS NULL THEN 'orphan'
            WHEN u.actif IS NOT TRUE THEN 'suspended'
            ELSE 'live' END AS state,
       state IN ('live', 'suspended') AS kept
FROM sessions s LEFT JOIN utilisateurs u ON u.id = s.utilisateur_id
"""
