-- Derived columns no hop-2 edge ends at.
SELECT c.col_id, c.owner_name, c.table_name, c.column_name, c.description, c.comments
FROM lineage_cols c
WHERE c.stage = 'derived'
  AND NOT EXISTS (
    SELECT 1 FROM lineage_maps m JOIN lineage_cols f ON f.col_id = m.from_id AND f.stage = 'target'
    WHERE m.to_id = c.col_id)
