-- Hop-1 edges with both ends described.
SELECT f.owner_name AS source_owner_name, f.table_name AS source_table_name, f.column_name AS source_column_name, f.description AS source_description, f.comments AS source_comments, t.owner_name AS target_owner_name, t.table_name AS target_table_name, t.column_name AS target_column_name, t.description AS target_description, t.comments AS target_comments, m.comments AS map_comments
FROM lineage_maps m
JOIN lineage_cols f ON f.col_id = m.from_id AND f.stage = 'source'
JOIN lineage_cols t ON t.col_id = m.to_id AND t.stage = 'target'
