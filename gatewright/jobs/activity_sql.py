"""DuckDB SQL reference queries for the jobs in ``activity``."""

from gatewright.jobs.shared_sql import LOGINS_CTE

_POSITIVE_DURATION_SESSIONS_CTE = (
    "lasting AS (FROM sessions WHERE date_expiration > date_creation)"
)

LOGIN_HISTORY = """
SELECT id, utilisateur_id,
       (row_number() OVER (PARTITION BY utilisateur_id ORDER BY date_heure DESC NULLS FIRST, id DESC))::INT
           AS position,
       email_tentative, date_heure, adresse_ip, user_agent, succes, message
FROM logs_connexion WHERE utilisateur_id IS NOT NULL
QUALIFY position <= 50
"""

FAILED_LOGINS_BY_DAY = """
SELECT date_heure::DATE AS jour, count(*) AS tentatives_echouees
FROM logs_connexion WHERE NOT succes AND date_heure >= TIMESTAMP '2024-01-23'
GROUP BY ALL ORDER BY 1 DESC
"""

LOGIN_OUTCOMES_DAILY = """
SELECT date_heure::DATE AS jour,
       count(*) FILTER (succes AND message = 'Connexion réussie') AS logins,
       count(*) FILTER (succes AND message = 'Déconnexion') AS logouts,
       count(*) FILTER (NOT succes) AS failures,
       count(*) FILTER (NOT succes AND message = 'Mot de passe incorrect') AS bad_password,
       count(*) FILTER (NOT succes AND message = 'Compte désactivé') AS inactive,
       count(*) FILTER (NOT succes AND message = 'Email inexistant') AS unknown_email,
       failures / nullif(failures + logins, 0) AS failure_rate
FROM logs_connexion WHERE date_heure IS NOT NULL GROUP BY jour
"""

ROLLING_ACTIVE_USERS = f"""
WITH {LOGINS_CTE},
active AS (SELECT DISTINCT utilisateur_id, date_heure::DATE AS seen FROM logins)
SELECT jour,
       count(DISTINCT utilisateur_id) FILTER (seen = jour) AS users_1d,
       count(DISTINCT utilisateur_id) FILTER (seen >= jour - 6) AS users_7d,
       count(DISTINCT utilisateur_id) AS users_30d
FROM (SELECT DISTINCT seen AS jour FROM active) JOIN active ON seen BETWEEN jour - 29 AND jour
GROUP BY jour
"""

SIGNUP_COHORT_RETENTION = f"""
WITH {LOGINS_CTE},
cohorts AS (
    SELECT id AS utilisateur_id, date_trunc('week', date_creation)::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM utilisateurs WHERE date_creation IS NOT NULL)
SELECT cohort_week, ((date_heure::DATE - cohort_week) // 7)::INT AS week_number, cohort_size,
       count(DISTINCT utilisateur_id) AS active_users, active_users / cohort_size AS retention
FROM cohorts JOIN logins USING (utilisateur_id) WHERE date_heure >= cohort_week
GROUP BY 1, 2, 3
"""

LOGIN_DURATIONS = """
WITH visits AS (
    SELECT *, lag(id) OVER w AS previous_id, lag(message) OVER w AS previous_message,
           (epoch_us(date_heure) - epoch_us(lag(date_heure) OVER w)) // 1000000 AS elapsed,
           previous_message = 'Connexion réussie' AND elapsed < 86400 AS paired
    FROM logs_connexion
    WHERE succes AND utilisateur_id IS NOT NULL AND date_heure IS NOT NULL
      AND message IN ('Connexion réussie', 'Déconnexion')
    WINDOW w AS (PARTITION BY utilisateur_id ORDER BY date_heure, id))
SELECT id AS logout_id, utilisateur_id, date_heure AS logout_at,
       if(paired, previous_id, NULL) AS login_id, if(paired, elapsed, NULL) AS seconds
FROM visits WHERE message = 'Déconnexion'
"""

DELETED_ACCOUNT_TRACES = """
SELECT email_tentative, count(*) AS traces, count(DISTINCT adresse_ip) AS addresses,
       min(date_heure) AS first_seen, max(date_heure) AS last_seen, u.id AS current_user_id
FROM logs_connexion LEFT JOIN utilisateurs u ON u.email = email_tentative
WHERE utilisateur_id IS NULL AND email_tentative <> 'erased ' || logs_connexion.id
  AND message IN ('Connexion réussie', 'Déconnexion', 'Mot de passe incorrect', 'Compte désactivé')
GROUP BY ALL
"""

ERASE_DELETED_ACCOUNT_TRACES = f"""
SELECT * REPLACE ('erased ' || id AS email_tentative, NULL::VARCHAR AS adresse_ip, NULL::VARCHAR AS user_agent)
FROM logs_connexion
WHERE utilisateur_id IS NULL AND email_tentative IN (SELECT email_tentative FROM ({DELETED_ACCOUNT_TRACES}))
"""

PEAK_CONCURRENT_SESSIONS = f"""
WITH {_POSITIVE_DURATION_SESSIONS_CTE},
at_creation AS (
    SELECT a.id, a.utilisateur_id, a.date_creation, count(*) AS open_now
    FROM lasting a JOIN lasting b
      ON b.utilisateur_id = a.utilisateur_id
     AND b.date_creation <= a.date_creation AND a.date_creation < b.date_expiration
    GROUP BY ALL)
SELECT utilisateur_id, count(*) AS session_count, max(open_now) AS peak,
       first(date_creation ORDER BY open_now DESC, date_creation) AS peak_at
FROM at_creation GROUP BY ALL
"""

SESSION_LOAD_BY_HOUR = f"""
WITH {_POSITIVE_DURATION_SESSIONS_CTE},
hours AS (SELECT date_trunc('hour', date_creation) AS hour_start, count(*) AS started FROM lasting GROUP BY ALL),
moments AS (
    SELECT moment, count(id) AS open_now
    FROM (SELECT hour_start AS moment FROM hours UNION SELECT date_creation FROM lasting)
    LEFT JOIN lasting ON date_creation <= moment AND moment < date_expiration
    GROUP BY moment)
SELECT hour_start, started, max(open_now) FILTER (moment = hour_start) AS open_at_start, max(open_now) AS peak_open
FROM hours JOIN moments ON date_trunc('hour', moment) = hour_start
GROUP BY hour_start, started
"""

SESSION_LOG_RECONCILIATION = f"""
WITH {LOGINS_CTE},
opened AS (
    SELECT utilisateur_id, date_creation AS instant, count(*) AS n
    FROM sessions WHERE date_creation IS NOT NULL GROUP BY ALL),
logged AS (SELECT utilisateur_id, date_heure AS instant, count(*) AS n FROM logins GROUP BY ALL)
SELECT utilisateur_id, instant, coalesce(opened.n, 0) AS session_count, coalesce(logged.n, 0) AS login_count,
       CASE WHEN login_count = 0 THEN 'no_login' WHEN session_count = 0 THEN 'no_session'
            ELSE 'count_mismatch' END AS problem
FROM opened FULL JOIN logged USING (utilisateur_id, instant)
WHERE session_count <> login_count
"""
