-- Source columns no hop-1 edge starts from.
SELECT c.col_id, c.owner_name, c.table_name, c.column_name, c.description, c.comments
FROM lineage_cols c
WHERE c.stage = 'source'
  AND NOT EXISTS (
    SELECT 1 FROM lineage_maps m JOIN lineage_cols f ON f.col_id = m.from_id AND f.stage = 'source'
    WHERE m.from_id = c.col_id)
