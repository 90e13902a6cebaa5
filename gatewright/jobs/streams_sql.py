"""DuckDB reference queries for the ``streams`` jobs after all input is processed. Generated IDs are omitted."""

from gatewright.jobs.shared_sql import DECISIONS_CTE, USER_PERMISSIONS_CTE

STREAM_LOGIN_AUDIT = f"WITH {DECISIONS_CTE} SELECT * FROM login_rows"

STREAM_FAILED_LOGINS = """
SELECT date_heure::DATE AS jour, count(*) AS tentatives_echouees
FROM logs_connexion WHERE NOT succes AND date_heure IS NOT NULL GROUP BY ALL
"""

STREAM_FAILURE_ALERTS = """
WITH placed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, date_heure) - to_minutes(unnest([0, 5])) AS period_start
    FROM logs_connexion WHERE NOT succes AND date_heure IS NOT NULL)
SELECT email_tentative, period_start, count(*) AS failures, max(date_heure) AS last_failure_at
FROM placed GROUP BY ALL HAVING failures >= 5
"""

STREAM_SESSION_CHECKS = """
WITH matched AS (
    SELECT DISTINCT request_id, ts, operation, r.token, s.utilisateur_id AS owner_id,
           (s.actif AND u.actif AND date_expiration > ts AND coalesce(s.date_creation <= ts, true)) IS TRUE AS open
    FROM api_requests r LEFT JOIN sessions s USING (token) LEFT JOIN utilisateurs u ON u.id = s.utilisateur_id
    WHERE coalesce(operation, '') NOT IN ('register', 'login'))
SELECT request_id,
       CASE WHEN coalesce(token, '') = '' THEN 'missing_token'
            WHEN NOT open OR bool_or(open AND operation = 'logout') OVER earlier THEN 'invalid_token'
            WHEN operation = 'logout' THEN 'logged_out'
            ELSE 'ok' END AS outcome,
       if(outcome IN ('ok', 'logged_out'), owner_id, NULL) AS utilisateur_id
FROM matched
WINDOW earlier AS (PARTITION BY token ORDER BY ts, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

STREAM_ACCESS_DENIALS = f"""
WITH {USER_PERMISSIONS_CTE}
SELECT c.utilisateur_id, date_trunc('hour', ts) AS hour_start, count(DISTINCT check_id) AS checks,
       count(DISTINCT check_id) FILTER (h.actif IS NOT TRUE) AS denied
FROM permission_checks c LEFT JOIN held h USING (utilisateur_id, ressource, action)
WHERE c.utilisateur_id IS NOT NULL
GROUP BY 1, 2 HAVING denied > 0
"""

STREAM_REGISTRATIONS = f"""
WITH {DECISIONS_CTE}
SELECT email, request_id, nom[:100] AS nom, prenom[:100] AS prenom, ts AS date_creation
FROM signups WHERE outcome = 'created'
"""

STREAM_USER_CHANGES = f"""
WITH {DECISIONS_CTE}
SELECT * FROM (
    SELECT id, email, nom, prenom, actif, date_modification
    FROM utilisateurs ANTI JOIN last_updates ON target_id = id
    UNION ALL
    SELECT target_id, email, nom, prenom, actif, ts FROM last_updates)
WHERE id NOT IN (FROM gone)
"""

FEED_LATENESS = """
WITH arrivals AS (
    SELECT 'api_requests' AS feed, request_id AS id, ts FROM api_requests
    UNION SELECT 'permission_checks', check_id, ts FROM permission_checks
    UNION SELECT 'role_requests', assignment_id, ts FROM role_requests
    UNION SELECT 'logs_connexion', id, date_heure FROM logs_connexion),
clocked AS (
    SELECT *, max(ts) FILTER (ts <= TIMESTAMP '2024-01-31 12:00:00') OVER (PARTITION BY feed ORDER BY id) AS clock
    FROM arrivals WHERE ts IS NOT NULL),
delays AS (
    SELECT feed, greatest(epoch_us(clock) - epoch_us(ts), 0) AS delay,
           unnest([0, 60, 600, 3600, 21600, 86400, 604800])::BIGINT AS lateness_seconds
    FROM clocked)
SELECT feed, lateness_seconds, count(*) FILTER (delay > 1000000 * lateness_seconds) AS late_rows,
       count(*) AS dated_rows, max(delay) // 1000000 AS longest_delay_seconds
FROM delays GROUP BY feed, lateness_seconds
"""
