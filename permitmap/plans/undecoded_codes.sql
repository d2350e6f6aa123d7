-- Coded values with no dictionary entry, with the number of rows carrying each.
WITH codes(table_name, column_name, code) AS (
    SELECT 'reg_proj', 'proj_stg_cd', proj_stg_cd FROM reg_proj
    UNION ALL SELECT 'reg_proj', 'proj_rcmmd_cd', proj_rcmmd_cd FROM reg_proj
    UNION ALL SELECT 'reg_proj', 'fac_rule_id', fac_rule_id FROM reg_proj
    UNION ALL SELECT 'reg_proj', 'prmry_cnty_id', prmry_cnty_id FROM reg_proj
    UNION ALL SELECT 'reg_proj', 'proj_use_tp_cd', proj_use_tp_cd FROM reg_proj
    UNION ALL SELECT 'reg_proj', 'proj_use_sub_1_tp_cd', proj_use_sub_1_tp_cd FROM reg_proj
    UNION ALL SELECT 'reg_proj', 'app_tp_cd', app_tp_cd FROM reg_proj
    UNION ALL SELECT 'reg_proj', 'well_use_cd', well_use_cd FROM reg_proj
    UNION ALL SELECT 'reg_proj', 'grout_ln_tp_cd', grout_ln_tp_cd FROM reg_proj
    UNION ALL SELECT 'reg_proj', 'well_constr_mthd_cd', well_constr_mthd_cd FROM reg_proj
    UNION ALL SELECT 'reg_proj', 'dep_lic_no', dep_lic_no FROM reg_proj
    UNION ALL SELECT 'reg_proj', 'wp_crdnt_cd', wp_crdnt_cd FROM reg_proj
    UNION ALL SELECT 'proj_site', 'crdnt_cd', crdnt_cd FROM proj_site
    UNION ALL SELECT 'prty_role', 'prty_role_tp_cd', prty_role_tp_cd FROM prty_role
    UNION ALL SELECT 'cmplnc_item', 'cmplnc_item_tp_cd', cmplnc_item_tp_cd FROM cmplnc_item
    UNION ALL SELECT 'cmplnc_item', 'item_stg_cd', item_stg_cd FROM cmplnc_item
    UNION ALL SELECT 'stn', 'stn_tp_cd', stn_tp_cd FROM stn
    UNION ALL SELECT 'stn', 'stn_stts_cd', stn_stts_cd FROM stn
    UNION ALL SELECT 'stn', 'crdnt_cd', crdnt_cd FROM stn
    UNION ALL SELECT 'stn', 'mthd_dtrmn_cd', mthd_dtrmn_cd FROM stn
    UNION ALL SELECT 'stn', 'cnty_id', cnty_id FROM stn
    UNION ALL SELECT 'proj_stn', 'srce_tp_cd', srce_tp_cd FROM proj_stn
    UNION ALL SELECT 'proj_stn', 'mon_well_tp_cd', mon_well_tp_cd FROM proj_stn
    UNION ALL SELECT 'proj_stn', 'acct_mthd_tp_cd', acct_mthd_tp_cd FROM proj_stn
    UNION ALL SELECT 'proj_alloc', 'use_lvl_1_tp_cd', use_lvl_1_tp_cd FROM proj_alloc
    UNION ALL SELECT 'proj_alloc', 'use_lvl_2_tp_cd', use_lvl_2_tp_cd FROM proj_alloc
    UNION ALL SELECT 'proj_alloc', 'use_lvl_3_tp_cd', use_lvl_3_tp_cd FROM proj_alloc
    UNION ALL SELECT 'proj_alloc', 'use_lvl_4_tp_cd', use_lvl_4_tp_cd FROM proj_alloc
)
SELECT table_name, column_name, code, count(*) AS rows
FROM codes
WHERE code IS NOT NULL AND code NOT IN (SELECT tp_id FROM ref_codes)
GROUP BY table_name, column_name, code
