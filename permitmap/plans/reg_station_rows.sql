-- Regulated station layer rows (all columns but objectid); original positions projected to UTM zone 16N on GRS80 (Krueger series, fourth order).
WITH links AS (
    SELECT DISTINCT * FROM proj_stn
), applicants AS (
    SELECT DISTINCT a.cur_id, NULLIF(a.bsns_nm, '') AS owner_company_name, NULLIF(a.frst_nm, '') AS owner_first_name,
        NULLIF(a.last_nm, '') AS owner_last_name
    FROM prty_role a JOIN ref_codes r ON r.tp_id = a.prty_role_tp_cd AND r.tp_dsc = 'Applicant'
), groups AS (
    SELECT site_id, proj_wtr_srce_id, stn_id, use_lvl_1_tp_cd, use_lvl_2_tp_cd, use_lvl_3_tp_cd, use_lvl_4_tp_cd,
        CAST(round(avg(alloc_qty)) AS BIGINT) AS gpd
    FROM proj_alloc GROUP BY ALL
), rows AS (
    SELECT DISTINCT s.org_long_no, s.org_lat_no, NULLIF(cf.tp_dsc, '') AS code,
        CAST(s.stn_id AS VARCHAR) AS station_id, NULLIF(p.full_app_no, '') AS project_number,
        string_split(NULLIF(p.full_app_no, ''), '-') AS pp,
        NULLIF(s.fl_unq_well_id, '') AS fluwid, NULLIF(stp.tp_dsc, '') AS station_type, NULLIF(mw.tp_dsc, '') AS monitoring_well_type,
        NULLIF(s.stn_nm, '') AS station_name, NULLIF(sts.tp_dsc, '') AS station_status,
        CASE WHEN NULLIF(src.tp_dsc, '') = 'Unconfined Aquifer' THEN NULL ELSE NULLIF(src.tp_dsc, '') END AS water_source_type,
        NULLIF(l.srce_nm, '') AS water_source_name, NULLIF(mt.tp_dsc, '') AS meter_type,
        CASE WHEN NULLIF(stp.tp_dsc, '') = 'Pump' THEN l.pmp_intk_dmtr WHEN NULLIF(stp.tp_dsc, '') = 'Well' THEN s.nomnl_csng_dmtr_qty END AS diameter,
        s.totl_well_csng_dpth_qty AS casing_depth, s.cur_well_dpth_qty AS well_depth, l.pmp_max_cap_qty AS pump_rate,
        CASE WHEN l.en50_cd IS NULL THEN 'Unknown' WHEN l.en50_cd = 0 THEN 'No' WHEN l.en50_cd = 1 THEN 'Yes' ELSE 'Unknown' END AS pumping_report, CASE WHEN l.wtr_qual_mi_cd IS NULL THEN 'Unknown' WHEN l.wtr_qual_mi_cd = 0 THEN 'No' WHEN l.wtr_qual_mi_cd = 1 THEN 'Yes' ELSE 'Unknown' END AS wq_mi,
        CASE WHEN l.wtr_qual_lp_cd IS NULL THEN 'Unknown' WHEN l.wtr_qual_lp_cd = 0 THEN 'No' WHEN l.wtr_qual_lp_cd = 1 THEN 'Yes' ELSE 'Unknown' END AS wq_lp, CASE WHEN l.wtr_lvl_gw_cd IS NULL THEN 'Unknown' WHEN l.wtr_lvl_gw_cd = 0 THEN 'No' WHEN l.wtr_lvl_gw_cd = 1 THEN 'Yes' ELSE 'Unknown' END AS wl_gw,
        NULLIF(cn.tp_dsc, '') AS station_county, NULLIF(s.pnt_loc_dsc, '') AS station_location,
        CASE WHEN upper(NULLIF(lm.tp_dsc, '')) IN ('GPS1', 'GPS2', 'GPS3', 'GPS3S', 'GPS4') THEN 'GPS' WHEN upper(NULLIF(lm.tp_dsc, '')) = 'DIGITIZE' THEN 'Digitize' WHEN upper(NULLIF(lm.tp_dsc, '')) IN ('CONTROL SURVEY', 'MAP', 'OTHER/UNKNOWN', 'RESOURCE SURVEY') THEN 'Other' END AS location_method,
        NULLIF(pu.tp_dsc, '') AS project_primary_use, NULLIF(su.tp_dsc, '') AS project_secondary_use,
        NULLIF(u1.tp_dsc, '') AS water_use_level_1, NULLIF(u2.tp_dsc, '') AS water_use_level_2,
        NULLIF(u3.tp_dsc, '') AS water_use_level_3, NULLIF(u4.tp_dsc, '') AS water_use_level_4,
        CAST(g.gpd AS VARCHAR) AS station_allocation_gpd,
        p.prmt_wtr_alloc_qty AS project_allocation_gpd, p.new_wtr_alloc_qty AS project_allocation_monthly,
        NULLIF(stg.alias_tp_dsc, '') AS application_status, p.expir_dt AS expiration_date,
        a.owner_company_name, a.owner_first_name, a.owner_last_name,
        CAST(CASE WHEN p.cur_id <= 7541 THEN p.cur_id END AS DOUBLE) AS legacy_apnum,
        NULLIF(p.lgcy_app_no, '') AS legacy_permit_number, CAST(s.wi_id AS DOUBLE) AS wi_id,
        NULLIF(l.well_prmt_no, '') AS wps_permit
    FROM links l
    JOIN reg_proj p ON p.cur_id = l.cur_id
    JOIN applicants a ON a.cur_id = l.cur_id
    JOIN stn s ON s.stn_id = l.stn_id
    LEFT JOIN groups g ON g.site_id = l.site_id AND g.proj_wtr_srce_id = l.proj_wtr_srce_id AND g.stn_id = l.stn_id
    LEFT JOIN ref_codes cf ON cf.tp_id = s.crdnt_cd LEFT JOIN ref_codes stp ON stp.tp_id = s.stn_tp_cd LEFT JOIN ref_codes sts ON sts.tp_id = s.stn_stts_cd LEFT JOIN ref_codes mw ON mw.tp_id = l.mon_well_tp_cd
    LEFT JOIN ref_codes mt ON mt.tp_id = l.acct_mthd_tp_cd LEFT JOIN ref_codes cn ON cn.tp_id = s.cnty_id LEFT JOIN ref_codes pu ON pu.tp_id = p.proj_use_tp_cd
    LEFT JOIN ref_codes su ON su.tp_id = p.proj_use_sub_1_tp_cd LEFT JOIN ref_codes u1 ON u1.tp_id = g.use_lvl_1_tp_cd LEFT JOIN ref_codes u2 ON u2.tp_id = g.use_lvl_2_tp_cd
    LEFT JOIN ref_codes u3 ON u3.tp_id = g.use_lvl_3_tp_cd LEFT JOIN ref_codes u4 ON u4.tp_id = g.use_lvl_4_tp_cd LEFT JOIN ref_codes src ON src.tp_id = l.srce_tp_cd
    LEFT JOIN ref_codes lm ON lm.tp_id = s.mthd_dtrmn_cd LEFT JOIN ref_codes stg ON stg.tp_id = p.proj_stg_cd
), located_r AS (
    SELECT *, CASE WHEN code = 'DD' AND org_long_no > -89.3 AND org_long_no < -82.0 AND org_lat_no > 28.1 AND org_lat_no < 32.4 THEN 'DD' WHEN code = 'DMS' AND -org_long_no > -891800 AND -org_long_no < -820000 AND org_lat_no > 280600 AND org_lat_no < 322400 THEN 'DMS' WHEN code = 'UTM' AND org_long_no > 278384 AND org_long_no < 970683 AND org_lat_no > 3113692 AND org_lat_no < 3592337 THEN 'UTM' END AS route FROM rows
), located_d AS (
    SELECT *, CASE route WHEN 'DD' THEN org_long_no WHEN 'DMS' THEN -(sign(org_long_no) * (floor(abs(org_long_no) / 10000) + (floor(abs(org_long_no) / 100) % 100) / 60 + (abs(org_long_no) % 100) / 3600)) END AS lon,
        CASE route WHEN 'DD' THEN org_lat_no WHEN 'DMS' THEN sign(org_lat_no) * (floor(abs(org_lat_no) / 10000) + (floor(abs(org_lat_no) / 100) % 100) / 60 + (abs(org_lat_no) % 100) / 3600) END AS lat
    FROM located_r
), located_t AS (
    SELECT *, sinh(atanh(sin(radians(lat))) - CAST(0.08181919104281579 AS DOUBLE) * atanh(CAST(0.08181919104281579 AS DOUBLE) * sin(radians(lat)))) AS t,
        radians(lon + 87.0) AS dl
    FROM located_d
), located_xe AS (
    SELECT *, atan2(t, cos(dl)) AS xi, atanh(sin(dl) / sqrt(1 + t * t)) AS eta FROM located_t
), located AS (
    SELECT * EXCLUDE (t, dl, xi, eta),
        CASE WHEN route = 'UTM' THEN org_long_no WHEN route IS NOT NULL THEN 500000 + 6364902.1661127405 * (eta + CAST(0.0008377318247344344 AS DOUBLE) * cos(2 * xi) * sinh(2 * eta) + CAST(7.608527788826164e-07 AS DOUBLE) * cos(4 * xi) * sinh(4 * eta) + CAST(1.1976380191731537e-09 AS DOUBLE) * cos(6 * xi) * sinh(6 * eta) + CAST(2.443376242510368e-12 AS DOUBLE) * cos(8 * xi) * sinh(8 * eta)) END AS px,
        CASE WHEN route = 'UTM' THEN org_lat_no WHEN route IS NOT NULL THEN 6364902.1661127405 * (xi + CAST(0.0008377318247344344 AS DOUBLE) * sin(2 * xi) * cosh(2 * eta) + CAST(7.608527788826164e-07 AS DOUBLE) * sin(4 * xi) * cosh(4 * eta) + CAST(1.1976380191731537e-09 AS DOUBLE) * sin(6 * xi) * cosh(6 * eta) + CAST(2.443376242510368e-12 AS DOUBLE) * sin(8 * xi) * cosh(8 * eta)) END AS py
    FROM located_xe
)
SELECT px AS shape_x, py AS shape_y, station_id, project_number,
    CASE WHEN array_length(pp) >= 2 THEN NULLIF(pp[1], '') END AS permit_type,
        CASE WHEN array_length(pp) >= 3 THEN NULLIF(pp[2], '') END AS county_fips,
        CASE WHEN array_length(pp) >= 4 THEN NULLIF(pp[3], '') END AS official_permit_number,
        NULLIF(CASE WHEN array_length(pp) >= 4 THEN array_to_string(pp[4:], '-') ELSE project_number END, '') AS sequence_number,
    fluwid, station_type, monitoring_well_type, station_name, station_status, water_source_type,
    water_source_name, meter_type, diameter, casing_depth, well_depth, pump_rate, pumping_report, wq_mi, wq_lp,
    wl_gw, station_county, station_location, location_method, project_primary_use, project_secondary_use,
    water_use_level_1, water_use_level_2, water_use_level_3, water_use_level_4, station_allocation_gpd,
    project_allocation_gpd, project_allocation_monthly, application_status, expiration_date, owner_company_name,
    owner_first_name, owner_last_name, legacy_apnum, legacy_permit_number, wi_id, wps_permit
FROM located
