-- Source columns traced through target columns to derived columns.
WITH h1 AS (
    SELECT s.col_id AS source_col_id, t.col_id AS target_col_id,
        s.owner_name || '.' || s.table_name || '.' || s.column_name AS source_name,
        t.owner_name || '.' || t.table_name || '.' || t.column_name AS target_name
    FROM lineage_maps m
    JOIN lineage_cols s ON s.col_id = m.from_id AND s.stage = 'source'
    JOIN lineage_cols t ON t.col_id = m.to_id AND t.stage = 'target'
), h2 AS (
    SELECT t.col_id AS target_col_id, d.col_id AS derived_col_id,
        d.owner_name || '.' || d.table_name || '.' || d.column_name AS derived_name
    FROM lineage_maps m
    JOIN lineage_cols t ON t.col_id = m.from_id AND t.stage = 'target'
    JOIN lineage_cols d ON d.col_id = m.to_id AND d.stage = 'derived'
)
SELECT h1.source_col_id, h1.target_col_id, h2.derived_col_id, h1.source_name, h1.target_name, h2.derived_name
FROM h1 JOIN h2 ON h1.target_col_id = h2.target_col_id
