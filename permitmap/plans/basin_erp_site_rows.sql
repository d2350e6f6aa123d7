-- ERP master rows inside a basin (all columns but objectid), less exemptions and forestry.
WITH proj AS (
    SELECT p.cur_id, NULLIF(p.full_app_no, '') AS project_number, string_split(NULLIF(p.full_app_no, ''), '-') AS pp,
        NULLIF(st.alias_tp_dsc, '') AS application_status, NULLIF(r.tp_dsc, '') AS rule_code,
        NULLIF(r.alias_tp_dsc, '') AS rule_description, NULLIF(p.proj_nm, '') AS project_name,
        NULLIF(cn.tp_dsc, '') AS project_county,
        CASE WHEN p.expir_dt >= TIMESTAMP '0100-01-01 00:00:00' THEN p.expir_dt END AS expiration_date,
        CASE WHEN p.dcsn_dt >= TIMESTAMP '0100-01-01 00:00:00' THEN p.dcsn_dt END AS issue_date,
        NULLIF(p.lgcy_app_no, '') AS legacy_permit_number
    FROM reg_proj p
    JOIN ref_codes r ON r.tp_id = p.fac_rule_id AND NULLIF(r.tp_dsc, '') IN ('40A-4', '40A-44', '62-330')
    LEFT JOIN ref_codes st ON st.tp_id = p.proj_stg_cd
    LEFT JOIN ref_codes cn ON cn.tp_id = p.prmry_cnty_id
), parties AS (
    SELECT DISTINCT a.cur_id, NULLIF(r.tp_dsc, '') AS party_role, NULLIF(a.bsns_nm, '') AS party_company_name,
        NULLIF(a.frst_nm, '') AS party_first_name, NULLIF(a.last_nm, '') AS party_last_name
    FROM prty_role a LEFT JOIN ref_codes r ON r.tp_id = a.prty_role_tp_cd
), items AS (
    SELECT c.cur_id,
        CASE WHEN c.revw_due_dt >= TIMESTAMP '0100-01-01 00:00:00' THEN CAST(CAST(c.revw_due_dt AS DATE) AS TIMESTAMP) END AS review_date,
        CAST(c.cmplnc_item_id AS DOUBLE) AS item_number, NULLIF(t.tp_dsc, '') AS item_type, NULLIF(g.tp_dsc, '') AS item_stage
    FROM cmplnc_item c LEFT JOIN ref_codes t ON t.tp_id = c.cmplnc_item_tp_cd LEFT JOIN ref_codes g ON g.tp_id = c.item_stg_cd
), sites AS (
    SELECT s.site_id, s.cur_id, s.long_no, s.lat_no, coalesce(NULLIF(f.tp_dsc, ''), 'DMS') AS code, NULLIF(s.loc_dsc, '') AS site_location
    FROM proj_site s LEFT JOIN ref_codes f ON f.tp_id = s.crdnt_cd
), joined AS (
    SELECT DISTINCT s.*, p.* EXCLUDE (cur_id), a.* EXCLUDE (cur_id), i.* EXCLUDE (cur_id)
    FROM sites s JOIN proj p ON p.cur_id = s.cur_id
    LEFT JOIN parties a ON a.cur_id = s.cur_id
    LEFT JOIN items i ON i.cur_id = s.cur_id
), located_r AS (
    SELECT *, CASE WHEN code = 'DD' AND long_no > -89.3 AND long_no < -82.0 AND lat_no > 28.1 AND lat_no < 32.4 THEN 'DD' WHEN code = 'DMS' AND -long_no > -891800 AND -long_no < -820000 AND lat_no > 280600 AND lat_no < 322400 THEN 'DMS' WHEN code = 'UTM' AND long_no > 278384 AND long_no < 970683 AND lat_no > 3113692 AND lat_no < 3592337 THEN 'UTM' END AS route FROM joined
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
master AS (
SELECT px AS shape_x, py AS shape_y, CAST(site_id AS DOUBLE) AS site_id, CAST(cur_id AS DOUBLE) AS permit_number,
    project_number, CASE WHEN array_length(pp) >= 2 THEN NULLIF(pp[1], '') END AS permit_type,
        CASE WHEN array_length(pp) >= 3 THEN NULLIF(pp[2], '') END AS county_fips,
        CASE WHEN array_length(pp) >= 4 THEN NULLIF(pp[3], '') END AS official_permit_number,
        NULLIF(CASE WHEN array_length(pp) >= 4 THEN array_to_string(pp[4:], '-') ELSE project_number END, '') AS sequence_number,
    application_status, rule_code, rule_description, project_name, project_county, site_location,
    party_role, party_company_name, party_first_name, party_last_name,
    expiration_date, issue_date, review_date, legacy_permit_number, item_number, item_type, item_stage
FROM located), points AS (
    SELECT row_number() OVER () AS rid, * FROM master
    WHERE shape_x IS NOT NULL
      AND rule_description NOT IN ('ERP Permit Determination/Exemption', 'Forestry Authorization')
), pairs AS (
    SELECT p.rid AS stn_id, b.basin_id, p.shape_x AS px, p.shape_y AS py, b.shape
    FROM points p, basins b
), rings AS (
    SELECT stn_id, basin_id, px, py, ring_no, ring
    FROM pairs, LATERAL (SELECT generate_subscripts(shape, 1) AS ring_no, unnest(shape) AS ring)
), edges AS (
    SELECT stn_id, basin_id, px, py, ring_no,
        ring[i].x AS x1, ring[i].y AS y1,
        ring[CASE WHEN i = len(ring) THEN 1 ELSE i + 1 END].x AS x2,
        ring[CASE WHEN i = len(ring) THEN 1 ELSE i + 1 END].y AS y2
    FROM rings, LATERAL (SELECT unnest(range(1, len(ring) + 1)) AS i)
), per_ring AS (
    SELECT stn_id, basin_id, ring_no,
        sum(CASE WHEN (y1 > py) != (y2 > py) AND px < x1 + (x2 - x1) * (py - y1) / (y2 - y1) THEN 1 ELSE 0 END) % 2 = 1 AS inside,
        bool_or(abs((px - x1) * (y2 - y1) - (py - y1) * (x2 - x1)) <= 1e-6 * sqrt((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1))
            AND px BETWEEN least(x1, x2) - 1e-6 AND greatest(x1, x2) + 1e-6
            AND py BETWEEN least(y1, y2) - 1e-6 AND greatest(y1, y2) + 1e-6) AS on_edge
    FROM edges
    GROUP BY stn_id, basin_id, ring_no
), contained AS (
    SELECT stn_id, basin_id
    FROM per_ring
    GROUP BY stn_id, basin_id
    HAVING bool_or(on_edge) OR (bool_or(ring_no = 1 AND inside) AND NOT bool_or(ring_no > 1 AND inside))
)
SELECT p.shape_x, p.shape_y, p.site_id, p.permit_number, p.project_number, p.permit_type, p.county_fips, p.official_permit_number, p.sequence_number, p.application_status, p.rule_code, p.rule_description, p.project_name, p.project_county, p.site_location, p.party_role, p.party_company_name, p.party_first_name, p.party_last_name, p.expiration_date, p.issue_date, p.legacy_permit_number, p.shape_x AS longitude, p.shape_y AS latitude
FROM contained c JOIN points p ON p.rid = c.stn_id
