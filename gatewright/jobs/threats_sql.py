"""DuckDB reference queries for the ``threats`` jobs."""

from string import ascii_lowercase, ascii_uppercase

from gatewright.jobs.shared_sql import LOGINS_CTE

_ACCOUNT_LINKS_CTE = f"""{LOGINS_CTE},
uses AS (
    FROM (SELECT DISTINCT adresse_ip, utilisateur_id FROM logins WHERE adresse_ip IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY adresse_ip) <= 20),
links AS (SELECT DISTINCT a.utilisateur_id, b.utilisateur_id AS other FROM uses a JOIN uses b USING (adresse_ip))"""

BRUTE_FORCE_BURSTS = """
WITH marked AS (
    SELECT *, coalesce(date_heure > lag(date_heure) OVER w + INTERVAL 5 MINUTE, true) AS starts
    FROM logs_connexion WHERE NOT succes AND date_heure IS NOT NULL
    WINDOW w AS (PARTITION BY email_tentative ORDER BY date_heure, id)),
numbered AS (SELECT *, count_if(starts) OVER (PARTITION BY email_tentative ORDER BY date_heure, id) AS n FROM marked)
SELECT email_tentative, min(date_heure) AS started_at, max(date_heure) AS ended_at,
       count(*) AS failures, count(DISTINCT adresse_ip) AS addresses
FROM numbered GROUP BY email_tentative, n HAVING failures >= 5
"""

SUCCESS_AFTER_FAILURES = f"""
WITH {LOGINS_CTE},
spans AS (
    SELECT *, lag((date_heure, id)) OVER (PARTITION BY utilisateur_id ORDER BY date_heure, id) AS since FROM logins)
SELECT s.id, s.utilisateur_id, s.date_heure, count(*) AS failures, min(f.date_heure) AS first_failure_at,
       bool_or(f.adresse_ip = s.adresse_ip) IS TRUE AS same_address
FROM spans s JOIN logs_connexion f USING (utilisateur_id)
WHERE NOT f.succes AND f.date_heure IS NOT NULL AND (f.date_heure, f.id) < (s.date_heure, s.id)
  AND (since IS NULL OR (f.date_heure, f.id) > since)
GROUP BY 1, 2, 3 HAVING failures >= 5
"""

PASSWORD_SPRAY_SOURCES = """
SELECT adresse_ip, date_trunc('hour', date_heure) AS hour_start,
       count(*) FILTER (NOT succes) AS failures,
       count(DISTINCT email_tentative) FILTER (NOT succes) AS failed_emails,
       count(DISTINCT email_tentative) FILTER (NOT succes AND message = 'Email inexistant') AS unknown_emails,
       coalesce(list_sort(list_distinct(list(utilisateur_id) FILTER (succes AND message = 'Connexion réussie'))), [])
           AS entered_user_ids
FROM logs_connexion WHERE adresse_ip IS NOT NULL AND date_heure IS NOT NULL
GROUP BY 1, 2 HAVING failed_emails >= 10
"""

NEW_DEVICE_LOGINS = f"""
WITH {LOGINS_CTE},
known AS (FROM logins WHERE adresse_ip IS NOT NULL AND user_agent IS NOT NULL)
SELECT n.id, n.utilisateur_id, n.date_heure, n.adresse_ip, n.user_agent, max(e.date_heure) AS previous_login_at
FROM known n JOIN known e ON e.utilisateur_id = n.utilisateur_id AND e.date_heure < n.date_heure
GROUP BY 1, 2, 3, 4, 5
HAVING NOT bool_or(e.adresse_ip = n.adresse_ip OR e.user_agent = n.user_agent)
"""

# DuckDB's levenshtein counts bytes, so check for a single-character edit at each position instead.
MISTYPED_EMAIL_MATCHES = f"""
WITH typed AS (
    SELECT email_tentative, count(*) AS attempts,
           translate(trim(email_tentative, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS a
    FROM logs_connexion WHERE NOT succes AND message = 'Email inexistant' GROUP BY email_tentative),
meant AS (
    SELECT id, email, translate(trim(email, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS b FROM utilisateurs)
SELECT email_tentative, id AS utilisateur_id, email, (a <> b)::INT AS distance, attempts
FROM typed JOIN meant ON abs(length(a) - length(b)) <= 1
WHERE CASE WHEN levenshtein(a, b) <= 4 THEN list_bool_or([
    a[:i - 1] = b[:i - 1] AND (a[i + 1:] = b[i + 1:] OR a[i:] = b[i + 1:] OR a[i + 1:] = b[i:])
    FOR i IN range(1, length(a) + 2)]) END
"""

LINKED_ACCOUNT_CLUSTERS = f"""
WITH RECURSIVE {_ACCOUNT_LINKS_CTE},
reached (origin, utilisateur_id) AS (
    SELECT DISTINCT utilisateur_id, utilisateur_id FROM logins
    UNION
    SELECT origin, other FROM reached JOIN links USING (utilisateur_id))
SELECT utilisateur_id, min(origin) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
"""

ATTACK_EXPOSURE_HOPS = f"""
WITH RECURSIVE {_ACCOUNT_LINKS_CTE},
reached (source_ip, utilisateur_id, hops) USING KEY (source_ip, utilisateur_id) AS (
    SELECT adresse_ip, utilisateur_id, 1 FROM uses SEMI JOIN ({PASSWORD_SPRAY_SOURCES}) USING (adresse_ip)
    UNION ALL
    SELECT DISTINCT r.source_ip, other, r.hops + 1
    FROM reached r JOIN links USING (utilisateur_id)
    ANTI JOIN recurring.reached seen ON seen.source_ip = r.source_ip AND seen.utilisateur_id = other)
SELECT utilisateur_id, min(hops) AS hops, first(source_ip ORDER BY hops, source_ip) AS source_ip
FROM reached GROUP BY ALL
"""
