-- Rows the original routing drops: UTM routes, and ERP sites with no format outside the DMS envelope.
WITH erp AS (
    SELECT s.site_id, s.long_no, s.lat_no, c.tp_dsc AS format_label
    FROM proj_site s
    JOIN reg_proj p ON p.cur_id = s.cur_id
    JOIN ref_codes r ON r.tp_id = p.fac_rule_id AND r.tp_dsc IN ('40A-4', '40A-44', '62-330')
    LEFT JOIN ref_codes c ON c.tp_id = s.crdnt_cd
), layer_stations AS (
    SELECT DISTINCT s.stn_id, s.org_long_no, s.org_lat_no, c.tp_dsc AS format_label
    FROM proj_stn l
    JOIN reg_proj p ON p.cur_id = l.cur_id
    JOIN stn s ON s.stn_id = l.stn_id
    LEFT JOIN ref_codes c ON c.tp_id = s.crdnt_cd
    WHERE EXISTS (
        SELECT 1 FROM prty_role a JOIN ref_codes r ON r.tp_id = a.prty_role_tp_cd
        WHERE a.cur_id = l.cur_id AND r.tp_dsc = 'Applicant')
),
permits AS (
    SELECT s.stn_id, s.long_no, s.lat_no, c.tp_dsc AS format_label
    FROM reg_proj p
    JOIN (SELECT cur_id, min(stn_id) AS stn_id FROM proj_stn GROUP BY cur_id) f ON f.cur_id = p.cur_id
    JOIN stn s ON s.stn_id = f.stn_id
    LEFT JOIN ref_codes g ON g.tp_id = p.proj_stg_cd
    LEFT JOIN ref_codes r ON r.tp_id = p.proj_rcmmd_cd
    LEFT JOIN ref_codes c ON c.tp_id = s.crdnt_cd
    WHERE p.fac_rule_id = 498 AND g.tp_dsc != 'RESC'
      AND r.tp_dsc NOT IN ('Administrative Denial', 'Substantive Denial', 'Withdrawn')
)
SELECT DISTINCT 'erp_site' AS layer, 'utm_bound' AS reason, site_id AS source_id,
    long_no AS raw_longitude, lat_no AS raw_latitude
FROM erp WHERE (CASE WHEN coalesce(format_label, 'DMS') = 'DD' AND long_no > -89.3 AND long_no < -82.0 AND lat_no > 28.1 AND lat_no < 32.4 THEN 'DD' WHEN coalesce(format_label, 'DMS') = 'DMS' AND -long_no > -891800 AND -long_no < -820000 AND lat_no > 280600 AND lat_no < 322400 THEN 'DMS' WHEN coalesce(format_label, 'DMS') = 'UTM' AND long_no > 278384 AND long_no < 970683 AND lat_no > 3113692 AND lat_no < 3592337 THEN 'UTM' END) = 'UTM'
UNION
SELECT 'erp_site', 'null_format', site_id, long_no, lat_no
FROM erp
WHERE format_label IS NULL AND long_no IS NOT NULL AND lat_no IS NOT NULL
  AND NOT (-long_no > -891800 AND -long_no < -820000 AND lat_no > 280600 AND lat_no < 322400)
UNION
SELECT 'reg_station', 'utm_bound', stn_id, org_long_no, org_lat_no
FROM layer_stations WHERE (CASE WHEN format_label = 'DD' AND org_long_no > -89.3 AND org_long_no < -82.0 AND org_lat_no > 28.1 AND org_lat_no < 32.4 THEN 'DD' WHEN format_label = 'DMS' AND -org_long_no > -891800 AND -org_long_no < -820000 AND org_lat_no > 280600 AND org_lat_no < 322400 THEN 'DMS' WHEN format_label = 'UTM' AND org_long_no > 278384 AND org_long_no < 970683 AND org_lat_no > 3113692 AND org_lat_no < 3592337 THEN 'UTM' END) = 'UTM'
UNION
SELECT 'well_permit', 'utm_bound', stn_id, long_no, lat_no
FROM permits WHERE (CASE WHEN format_label = 'DD' AND long_no > -89.3 AND long_no < -82.0 AND lat_no > 28.1 AND lat_no < 32.4 THEN 'DD' WHEN format_label = 'DMS' AND -long_no > -891800 AND -long_no < -820000 AND lat_no > 280600 AND lat_no < 322400 THEN 'DMS' WHEN format_label = 'UTM' AND long_no > 278384 AND long_no < 970683 AND lat_no > 3113692 AND lat_no < 3592337 THEN 'UTM' END) = 'UTM'
