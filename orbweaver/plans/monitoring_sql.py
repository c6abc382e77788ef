"""Reference SQL (DuckDB dialect) for the jobs in ``monitoring``, over the raw ``conn_log`` table."""

from orbweaver.plans.anomaly_sql import VALID_CONNECTIONS_CTE

ATTACK_EPISODES = f"""WITH {VALID_CONNECTIONS_CTE},
attacks AS (
    SELECT sensor, label, event_time, event_time - lag(event_time) OVER w <= INTERVAL 30 MINUTE AS follows
    FROM valid WHERE event_time IS NOT NULL AND label NOT IN ('normal.', 'normal')
    WINDOW w AS (PARTITION BY sensor, label ORDER BY event_time)
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE follows IS NOT TRUE) OVER (
        PARTITION BY sensor, label ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS episode
    FROM attacks
)
SELECT sensor, label, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS n
FROM numbered GROUP BY sensor, label, episode"""

CONNECTION_DRIFT = f"""WITH {VALID_CONNECTIONS_CTE},
sides AS (SELECT *, ingest_time >= TIMESTAMP '2026-03-08 00:00:00' AS is_new FROM valid),
sizes AS (SELECT count(*) FILTER (WHERE NOT is_new) AS n_reference, count(*) FILTER (WHERE is_new) AS n_new FROM sides),
numbers AS (
    SELECT CASE WHEN i = 1 THEN 0 ELSE i + 2 END AS field, features[i] AS value, is_new FROM sides, range(1, 39) t(i)
),
texts AS (
    SELECT 1 AS field, protocol AS value, is_new FROM sides
    UNION ALL SELECT 2, service, is_new FROM sides
    UNION ALL SELECT 3, tcp_state, is_new FROM sides
),
cumulative AS (
    SELECT field, value, count(*) FILTER (WHERE NOT is_new) OVER w / n_reference - count(*) FILTER (WHERE is_new) OVER w / n_new AS gap
    FROM numbers, sizes WINDOW w AS (PARTITION BY field ORDER BY value)
),
shares AS (
    SELECT field, value, count(*) FILTER (WHERE NOT is_new) / any_value(n_reference) - count(*) FILTER (WHERE is_new) / any_value(n_new) AS gap
    FROM texts, sizes GROUP BY field, value
),
drifts AS (
    SELECT field, max(abs(gap)) AS drift FROM cumulative GROUP BY field
    UNION ALL SELECT field, sum(abs(gap)) / 2 FROM shares GROUP BY field
)
SELECT CAST(field AS INTEGER) AS field, n_reference, n_new, drift FROM drifts, sizes WHERE n_reference > 0 AND n_new > 0"""
