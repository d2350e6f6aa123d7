-- Well permit layer rows (all columns but objectid); positions projected to UTM zone 16N on GRS80 (Krueger series, fourth order).
WITH firsts AS MATERIALIZED (
    SELECT cur_id, min(stn_id) AS stn_id FROM proj_stn GROUP BY cur_id
), base AS (
    SELECT p.cur_id, f.stn_id, s.long_no, s.lat_no, NULLIF(cf.tp_dsc, '') AS code,
        NULLIF(p.full_app_no, '') AS permit_number, NULLIF(p.lgcy_app_no, '') AS legacy_permit_number,
        NULLIF(r1.full_app_no, '') AS related_permit_1, NULLIF(p.rltd_txt, '') AS related_permit_2,
        NULLIF(jt.tp_dsc, '') AS job_type, NULLIF(st.alias_tp_dsc, '') AS status, p.offcl_id AS official_id,
        p.dcsn_dt AS issue_date, p.expir_dt AS expiration_date,
        CASE WHEN p.exmpt_cd IS NULL THEN 'No' WHEN p.exmpt_cd = 0 THEN 'No' WHEN p.exmpt_cd = 1 THEN 'Yes' ELSE 'Unknown' END AS exemption,
        NULLIF(p.ownr_frst_nm, '') AS owner_first, NULLIF(p.ownr_last_nm, '') AS owner_last, NULLIF(wu.tp_dsc, '') AS well_use,
        p.prmry_csng_dmtr_qty AS diameter, p.est_well_dpth_qty AS appl_well_depth, p.est_csng_dpth_qty AS appl_casing_depth,
        p.top_opn_intrvl_dpth_val AS open_hole_from, p.btm_opn_intrvl_dpth_val AS open_hole_to,
        p.top_scrn_intrvl_dpth_val AS screen_from, p.btm_scrn_intrvl_dpth_val AS screen_to,
        NULLIF(p.loc_frst_addr_txt, '') AS well_street, NULLIF(p.loc_scnd_addr_txt, '') AS well_street_2,
        NULLIF(p.loc_city_nm, '') AS well_city, NULLIF(cn.tp_dsc, '') AS well_county, NULLIF(p.prcl_id, '') AS parcel_id,
        NULLIF(s.twnshp_id, '') AS township, NULLIF(s.rng_id, '') AS range, s.sect_id AS section,
        NULLIF(r2.full_app_no, '') AS cu_permit, NULLIF(s.fl_unq_well_id, '') AS fluwid,
        CASE WHEN upper(NULLIF(lm.tp_dsc, '')) IN ('GPS1', 'GPS2', 'GPS3', 'GPS3S', 'GPS4') THEN 'GPS' WHEN upper(NULLIF(lm.tp_dsc, '')) = 'DIGITIZE' THEN 'Digitize' WHEN upper(NULLIF(lm.tp_dsc, '')) IN ('CONTROL SURVEY', 'MAP', 'OTHER/UNKNOWN', 'RESOURCE SURVEY') THEN 'Other' END AS location_method,
        p.dep_lic_no AS contractor_license, NULLIF(ct.tp_dsc, '') AS contractor_name,
        CASE WHEN p.wrca_cd IS NULL THEN 'Unknown' WHEN p.wrca_cd = 0 THEN 'No' WHEN p.wrca_cd = 1 THEN 'Yes' ELSE 'Unknown' END AS wrca, CASE WHEN p.arc_cd IS NULL THEN 'No' WHEN p.arc_cd = 0 THEN 'No' WHEN p.arc_cd = 1 THEN 'Yes' ELSE 'Unknown' END AS arc,
        NULLIF(gl.tp_dsc, '') AS grout_line, NULLIF(cm.tp_dsc, '') AS construction_method, CASE WHEN p.delin_cd IS NULL THEN 'Unknown' WHEN p.delin_cd = 0 THEN 'No' WHEN p.delin_cd = 1 THEN 'Yes' ELSE 'Unknown' END AS w62_524
    FROM reg_proj p
    JOIN firsts f ON f.cur_id = p.cur_id
    JOIN stn s ON s.stn_id = f.stn_id
    JOIN ref_codes st ON st.tp_id = p.proj_stg_cd AND st.tp_dsc != 'RESC'
    JOIN ref_codes rc ON rc.tp_id = p.proj_rcmmd_cd
        AND rc.tp_dsc NOT IN ('Administrative Denial', 'Substantive Denial', 'Withdrawn')
    LEFT JOIN reg_proj r1 ON r1.cur_id = p.rltd_cur_id
    LEFT JOIN reg_proj r2 ON r2.cur_id = p.cup_cur_id
    LEFT JOIN ref_codes cf ON cf.tp_id = s.crdnt_cd LEFT JOIN ref_codes jt ON jt.tp_id = p.app_tp_cd LEFT JOIN ref_codes wu ON wu.tp_id = p.well_use_cd LEFT JOIN ref_codes cn ON cn.tp_id = s.cnty_id
    LEFT JOIN ref_codes lm ON lm.tp_id = s.mthd_dtrmn_cd LEFT JOIN ref_codes ct ON ct.tp_id = p.dep_lic_no LEFT JOIN ref_codes gl ON gl.tp_id = p.grout_ln_tp_cd
    LEFT JOIN ref_codes cm ON cm.tp_id = p.well_constr_mthd_cd
    WHERE p.fac_rule_id = 498
), located_r AS (
    SELECT *, CASE WHEN code = 'DD' AND long_no > -89.3 AND long_no < -82.0 AND lat_no > 28.1 AND lat_no < 32.4 THEN 'DD' WHEN code = 'DMS' AND -long_no > -891800 AND -long_no < -820000 AND lat_no > 280600 AND lat_no < 322400 THEN 'DMS' WHEN code = 'UTM' AND long_no > 278384 AND long_no < 970683 AND lat_no > 3113692 AND lat_no < 3592337 THEN 'UTM' END AS route FROM base
), located_d AS (
    SELECT *, CASE route WHEN 'DD' THEN long_no WHEN 'DMS' THEN -(sign(long_no) * (floor(abs(long_no) / 10000) + (floor(abs(long_no) / 100) % 100) / 60 + (abs(long_no) % 100) / 3600)) END AS lon,
        CASE route WHEN 'DD' THEN lat_no WHEN 'DMS' THEN sign(lat_no) * (floor(abs(lat_no) / 10000) + (floor(abs(lat_no) / 100) % 100) / 60 + (abs(lat_no) % 100) / 3600) END AS lat
    FROM located_r
), located_t AS (
    SELECT *, sinh(atanh(sin(radians(lat))) - CAST(0.08181919104281579 AS DOUBLE) * atanh(CAST(0.08181919104281579 AS DOUBLE) * sin(radians(lat)))) AS t,
        radians(lon + 87.0) AS dl
    FROM located_d
), located_xe AS (
    SELECT *, atan2(t, cos(dl)) AS xi, atanh(sin(dl) / sqrt(1 + t * t)) AS eta FROM located_t
), located AS (
    SELECT * EXCLUDE (t, dl, xi, eta),
        CASE WHEN route = 'UTM' THEN long_no WHEN route IS NOT NULL THEN 500000 + 6364902.1661127405 * (eta + CAST(0.0008377318247344344 AS DOUBLE) * cos(2 * xi) * sinh(2 * eta) + CAST(7.608527788826164e-07 AS DOUBLE) * cos(4 * xi) * sinh(4 * eta) + CAST(1.1976380191731537e-09 AS DOUBLE) * cos(6 * xi) * sinh(6 * eta) + CAST(2.443376242510368e-12 AS DOUBLE) * cos(8 * xi) * sinh(8 * eta)) END AS px,
        CASE WHEN route = 'UTM' THEN lat_no WHEN route IS NOT NULL THEN 6364902.1661127405 * (xi + CAST(0.0008377318247344344 AS DOUBLE) * sin(2 * xi) * cosh(2 * eta) + CAST(7.608527788826164e-07 AS DOUBLE) * sin(4 * xi) * cosh(4 * eta) + CAST(1.1976380191731537e-09 AS DOUBLE) * sin(6 * xi) * cosh(6 * eta) + CAST(2.443376242510368e-12 AS DOUBLE) * sin(8 * xi) * cosh(8 * eta)) END AS py
    FROM located_xe
),
deg_a AS (
    SELECT *, py / 6364902.1661127405 AS ixi, (px - 500000) / 6364902.1661127405 AS ieta FROM located
), deg_b AS (
    SELECT *, ixi - (CAST(0.000837732168164144 AS DOUBLE) * sin(2 * ixi) * cosh(2 * ieta) + CAST(5.905869626082731e-08 AS DOUBLE) * sin(4 * ixi) * cosh(4 * ieta) + CAST(1.6734889049883464e-10 AS DOUBLE) * sin(6 * ixi) * cosh(6 * ieta) + CAST(2.1677378055967573e-13 AS DOUBLE) * sin(8 * ixi) * cosh(8 * ieta)) AS xi1, ieta - (CAST(0.000837732168164144 AS DOUBLE) * cos(2 * ixi) * sinh(2 * ieta) + CAST(5.905869626082731e-08 AS DOUBLE) * cos(4 * ixi) * sinh(4 * ieta) + CAST(1.6734889049883464e-10 AS DOUBLE) * cos(6 * ixi) * sinh(6 * ieta) + CAST(2.1677378055967573e-13 AS DOUBLE) * cos(8 * ixi) * sinh(8 * ieta)) AS eta1 FROM deg_a
), deg_c AS (
    SELECT *, asin(sin(xi1) / cosh(eta1)) AS chi FROM deg_b
), deg AS (
    SELECT * EXCLUDE (ixi, ieta, xi1, eta1, chi),
        round(-87.0 + degrees(atan2(sinh(eta1), cos(xi1))), 8) AS dlon,
        round(degrees(chi + CAST(0.0033565514855966932 AS DOUBLE) * sin(2 * chi) + CAST(6.571873148458866e-06 AS DOUBLE) * sin(4 * chi) + CAST(1.7646564264542834e-08 AS DOUBLE) * sin(6 * chi) + CAST(5.400482187759887e-11 AS DOUBLE) * sin(8 * chi)), 8) AS dlat
    FROM deg_c
)
SELECT px AS shape_x, py AS shape_y, permit_number, legacy_permit_number, related_permit_1, related_permit_2,
    job_type, status, official_id, issue_date, expiration_date, c.cmplt_dt AS completion_date, exemption,
    owner_first, owner_last, well_use, diameter, appl_well_depth, appl_casing_depth,
    c.totl_well_dpth_qty AS wcr_well_depth, c.csd_dpth_qty AS wcr_casing_depth,
    open_hole_from, open_hole_to, screen_from, screen_to, well_street, well_street_2, well_city, well_county,
    parcel_id, dlat AS latitude, dlon AS longitude, township, range, section, cu_permit, fluwid, location_method,
    contractor_license, contractor_name, wrca, arc, grout_line, construction_method, w62_524, deg.stn_id
FROM deg LEFT JOIN cmplnc_item c ON c.cur_id = deg.cur_id AND c.sbmt_stn_id = deg.stn_id
