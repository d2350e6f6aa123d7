-- Placeholder dates before year 100 in the dates the ERP layer publishes.
SELECT 'reg_proj' AS table_name, cur_id AS row_id, 'expir_dt' AS column_name, expir_dt AS value
FROM reg_proj WHERE expir_dt < TIMESTAMP '0100-01-01 00:00:00'
UNION ALL
SELECT 'reg_proj', cur_id, 'dcsn_dt', dcsn_dt FROM reg_proj WHERE dcsn_dt < TIMESTAMP '0100-01-01 00:00:00'
UNION ALL
SELECT 'cmplnc_item', cmplnc_item_id, 'revw_due_dt', revw_due_dt
FROM cmplnc_item WHERE revw_due_dt < TIMESTAMP '0100-01-01 00:00:00'
