-- Repeated names and edges, dangling edge ends and edges between the wrong stages.
WITH e AS (
    SELECT from_id, to_id, count(*) AS n FROM lineage_maps GROUP BY from_id, to_id
), ends AS (
    SELECT e.*, f.stage AS fs, t.stage AS ts
    FROM e LEFT JOIN lineage_cols f ON f.col_id = e.from_id LEFT JOIN lineage_cols t ON t.col_id = e.to_id
)
SELECT 'duplicate_name' AS rule, stage || ':' || owner_name || '.' || table_name || '.' || column_name AS ref,
    count(*) AS rows
FROM lineage_cols
WHERE stage IS NOT NULL AND owner_name IS NOT NULL AND table_name IS NOT NULL AND column_name IS NOT NULL
GROUP BY stage, owner_name, table_name, column_name HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_edge', CAST(from_id AS VARCHAR) || '>' || CAST(to_id AS VARCHAR), n FROM e WHERE n > 1
UNION ALL
SELECT 'dangling_from', CAST(from_id AS VARCHAR), sum(n) FROM ends WHERE fs IS NULL GROUP BY from_id
UNION ALL
SELECT 'dangling_to', CAST(to_id AS VARCHAR), sum(n) FROM ends WHERE ts IS NULL GROUP BY to_id
UNION ALL
SELECT 'wrong_stage', CAST(from_id AS VARCHAR) || '>' || CAST(to_id AS VARCHAR), n
FROM ends
WHERE fs IS NOT NULL AND ts IS NOT NULL
  AND NOT ((fs = 'source' AND ts = 'target') OR (fs = 'target' AND ts = 'derived'))
