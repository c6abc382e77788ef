"""Reference SQL (DuckDB dialect) for the jobs in ``structures``."""

NAME_CHAR_POSITIONS = r"""
SELECT artist_id, CAST(i - 1 AS INTEGER) AS pos, chars[i] AS ch
FROM (SELECT artist_id, regexp_extract_all(name, '(?s).') AS chars
      FROM artist_names WHERE name IS NOT NULL AND name <> ''),
     LATERAL generate_series(1, len(chars)) t(i)"""

NAME_CHAR_INDEX = f"""
SELECT artist_id, ch, list(pos ORDER BY pos) AS positions
FROM ({NAME_CHAR_POSITIONS}) GROUP BY artist_id, ch"""

FLOW_CHUNKS = """
SELECT flow_id, CAST(c AS INTEGER) AS chunk_no, bytes_per_sec[c * 60 + 1 : c * 60 + 60] AS chunk
FROM flow_samples, LATERAL range(0, CAST(ceil(len(bytes_per_sec) / 60.0) AS BIGINT)) t(c)
WHERE len(bytes_per_sec) > 0"""

TREE_LEAF_SUMS = """
WITH RECURSIVE nodes AS (
    SELECT node_id,
           CASE WHEN parent_id IN (SELECT node_id FROM net_tree) THEN parent_id END AS parent_id,
           bytes
    FROM net_tree
),
leaves AS (
    SELECT n.node_id, coalesce(n.bytes, 0) AS b FROM nodes n
    WHERE NOT EXISTS (SELECT 1 FROM nodes c WHERE c.parent_id = n.node_id)
),
up(node_id, b) AS (
    SELECT node_id, b FROM leaves
    UNION ALL
    SELECT n.parent_id, up.b FROM up JOIN nodes n ON n.node_id = up.node_id WHERE n.parent_id IS NOT NULL
)
SELECT n.node_id, CAST(coalesce(sum(up.b), 0) AS BIGINT) AS total
FROM nodes n LEFT JOIN up USING (node_id) GROUP BY n.node_id"""
