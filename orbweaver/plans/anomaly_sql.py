"""Reference SQL (DuckDB dialect) for the connection jobs in ``anomaly``.

Each constant states, over the raw ``conn_log`` table, what one job returns.
The tests run them in DuckDB and compare with the Spark jobs. The validation
rules are written here independently of the Spark code: split on commas and
check each field, rather than one pattern over the whole line.
"""

# The 38 number fields (field 0, then 4-40) must each look like this.
NUMBER_REGEX = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *"

VALID_CONNECTIONS_CTE = rf"""
dedup AS (
    SELECT * FROM conn_log
    QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY ingest_time, line) = 1
),
split AS (
    SELECT rec_id, sensor, event_time, ingest_time,
           string_split(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), ',') AS f
    FROM dedup WHERE line IS NOT NULL
),
shaped AS (
    SELECT rec_id, sensor, event_time, ingest_time,
           f[2] AS protocol, f[3] AS service, f[4] AS tcp_state, f[42] AS label,
           list_concat([f[1]], f[5:41]) AS num_text
    FROM split
    WHERE len(f) = 42 AND f[2] <> '' AND f[3] <> '' AND f[4] <> '' AND f[42] <> ''
),
valid AS (
    SELECT rec_id, sensor, event_time, ingest_time, protocol, service, tcp_state, label,
           list_transform(num_text, lambda x: TRY_CAST(trim(x) AS DOUBLE)) AS features
    FROM shaped
    WHERE list_aggregate(list_transform(num_text, lambda x: regexp_full_match(x, '{NUMBER_REGEX}')), 'bool_and')
      AND list_aggregate(list_transform(num_text, lambda x: isfinite(TRY_CAST(trim(x) AS DOUBLE))), 'bool_and')
)"""

INGEST_CONNECTIONS = f"""WITH {VALID_CONNECTIONS_CTE}
SELECT rec_id, sensor, event_time, ingest_time, protocol, service, tcp_state, label, features FROM valid"""

CONNECTION_LABEL_COUNTS = f"""WITH {VALID_CONNECTIONS_CTE}
SELECT label, count(*) AS n FROM valid GROUP BY label ORDER BY n DESC, label"""

NUMERIC_FEATURES = f"""WITH {VALID_CONNECTIONS_CTE}
SELECT rec_id, label, features FROM valid"""

EXPORTED_CONNECTION_LINES = f"""WITH {VALID_CONNECTIONS_CTE}
SELECT protocol, service, tcp_state, label, features FROM valid"""

CATEGORY_INDEX = f"""WITH {VALID_CONNECTIONS_CTE},
vals AS (
    SELECT DISTINCT 'protocol' AS "column", protocol AS value FROM valid
    UNION SELECT DISTINCT 'service', service FROM valid
    UNION SELECT DISTINCT 'tcp_state', tcp_state FROM valid
)
SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INTEGER) AS idx
FROM vals"""

_STATS_CTE = """
per_pos AS (
    SELECT i, count(*) AS n, avg(features[i]) AS mean, stddev_pop(features[i]) AS std
    FROM valid, range(1, 39) t(i) GROUP BY i
),
stats AS (SELECT list(mean ORDER BY i) AS means, list(std ORDER BY i) AS stds FROM per_pos)"""

FEATURE_STATS = f"""WITH {VALID_CONNECTIONS_CTE}, {_STATS_CTE}
SELECT CAST(i - 1 AS INTEGER) AS pos, n, mean, std FROM per_pos"""

STANDARDIZED_FEATURES = f"""WITH {VALID_CONNECTIONS_CTE}, {_STATS_CTE}
SELECT rec_id, label,
       list_transform(range(1, 39), lambda i: CASE WHEN stds[i] > 0 THEN (features[i] - means[i]) / stds[i]
                                              ELSE features[i] - means[i] END) AS features
FROM valid, stats"""

DISTANCE_TO_MEAN = f"""WITH {VALID_CONNECTIONS_CTE}, {_STATS_CTE}
SELECT rec_id, sqrt(list_sum(list_transform(range(1, 39), lambda i: (features[i] - means[i]) ^ 2))) AS distance
FROM valid, stats"""

_ONE_HOT_CTE = """
vocab AS (
    SELECT list(DISTINCT protocol ORDER BY protocol) AS pv, list(DISTINCT service ORDER BY service) AS sv,
           list(DISTINCT tcp_state ORDER BY tcp_state) AS tv
    FROM valid
),
encoded AS (
    SELECT rec_id, label,
           list_concat([features[1]],
                       list_transform(pv, lambda v: CASE WHEN v = protocol THEN 1.0 ELSE 0.0 END),
                       list_transform(sv, lambda v: CASE WHEN v = service THEN 1.0 ELSE 0.0 END),
                       list_transform(tv, lambda v: CASE WHEN v = tcp_state THEN 1.0 ELSE 0.0 END),
                       features[2:38]) AS features
    FROM valid, vocab
)"""

ONE_HOT_FEATURES = f"""WITH {VALID_CONNECTIONS_CTE}, {_ONE_HOT_CTE}
SELECT rec_id, label, features FROM encoded"""

ENCODED_STANDARDIZED_FEATURES = f"""WITH {VALID_CONNECTIONS_CTE}, {_ONE_HOT_CTE},
width AS (SELECT max(len(features)) AS w FROM encoded),
per_pos AS (
    SELECT i, avg(features[i]) AS mean, stddev_pop(features[i]) AS std
    FROM encoded, width, generate_series(1, w) t(i) GROUP BY i
),
stats AS (SELECT list(mean ORDER BY i) AS means, list(std ORDER BY i) AS stds FROM per_pos)
SELECT rec_id, label,
       list_transform(range(1, len(features) + 1),
                      lambda i: CASE WHEN stds[i] > 0 THEN (features[i] - means[i]) / stds[i]
                                ELSE features[i] - means[i] END) AS features
FROM encoded, stats"""

UNSEEN_CATEGORY_VALUES = f"""WITH {VALID_CONNECTIONS_CTE},
cv AS (
    SELECT rec_id, event_time >= TIMESTAMP '2026-03-08 00:00:00' AS is_new, 'protocol' AS "column",
           protocol AS value FROM valid WHERE event_time IS NOT NULL
    UNION ALL SELECT rec_id, event_time >= TIMESTAMP '2026-03-08 00:00:00', 'service', service
           FROM valid WHERE event_time IS NOT NULL
    UNION ALL SELECT rec_id, event_time >= TIMESTAMP '2026-03-08 00:00:00', 'tcp_state', tcp_state
           FROM valid WHERE event_time IS NOT NULL
)
SELECT "column", value, count(*) FILTER (WHERE is_new) AS n, min(rec_id) FILTER (WHERE is_new) AS first_rec_id
FROM cv GROUP BY "column", value
HAVING count(*) FILTER (WHERE NOT is_new) = 0 AND count(*) FILTER (WHERE is_new) > 0"""

# Centres 0..k-1 are the vectors of the k valid records with the lowest rec_id
# (k = 10, 3 rounds); each round assigns points to the nearest centre (ties to
# the lowest number) and moves each centre to its points' mean, or keeps it.
_LLOYD_ROUND = """
a{r} AS (
    SELECT rec_id, features,
           list_position(d, list_min(d)) - 1 AS cluster
    FROM (SELECT rec_id, features,
                 list_transform(c.centers, lambda ctr: list_sum(list_transform(range(1, 39), lambda i: (features[i] - ctr[i]) ^ 2))) AS d
          FROM points, c{r} c)
),
m{r} AS (
    SELECT cluster, list(avg_i ORDER BY i) AS center FROM (
        SELECT cluster, i, avg(features[i]) AS avg_i FROM a{r}, range(1, 39) t(i) GROUP BY cluster, i)
    GROUP BY cluster
),
c{n} AS (
    SELECT list(coalesce(m.center, c.centers[k + 1]) ORDER BY k) AS centers
    FROM c{r} c, range(0, 10) t(k) LEFT JOIN m{r} m ON m.cluster = t.k
)"""

KMEANS_LLOYD = f"""WITH {VALID_CONNECTIONS_CTE}, {_STATS_CTE},
points AS (
    SELECT rec_id, list_transform(range(1, 39), lambda i: CASE WHEN stds[i] > 0 THEN (features[i] - means[i]) / stds[i]
                                                         ELSE features[i] - means[i] END) AS features
    FROM valid, stats
),
c0 AS (SELECT list(features ORDER BY rec_id) AS centers FROM (SELECT * FROM points ORDER BY rec_id LIMIT 10)),
{_LLOYD_ROUND.format(r=0, n=1)},
{_LLOYD_ROUND.format(r=1, n=2)},
{_LLOYD_ROUND.format(r=2, n=3)},
final AS (
    SELECT list_position(d, list_min(d)) - 1 AS cluster FROM (
        SELECT list_transform(c.centers, lambda ctr: list_sum(list_transform(range(1, 39), lambda i: (features[i] - ctr[i]) ^ 2))) AS d
        FROM points, c3 c)
)
SELECT CAST(k AS INTEGER) AS cluster, c3.centers[k + 1] AS center,
       (SELECT count(*) FROM final WHERE final.cluster = k) AS n
FROM c3, range(0, 10) t(k)"""
