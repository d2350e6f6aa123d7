-- Stations of the regulated station layer that get no point, with the reason.
WITH layer_stations AS (
    SELECT DISTINCT s.stn_id, s.org_long_no, s.org_lat_no, c.tp_dsc AS format_label
    FROM proj_stn l
    JOIN reg_proj p ON p.cur_id = l.cur_id
    JOIN stn s ON s.stn_id = l.stn_id
    LEFT JOIN ref_codes c ON c.tp_id = s.crdnt_cd
    WHERE EXISTS (
        SELECT 1 FROM prty_role a JOIN ref_codes r ON r.tp_id = a.prty_role_tp_cd
        WHERE a.cur_id = l.cur_id AND r.tp_dsc = 'Applicant')
)
SELECT stn_id, format_label, org_long_no, org_lat_no,
    CASE WHEN org_long_no IS NULL OR org_lat_no IS NULL THEN 'Missing'
         WHEN format_label IS NULL OR format_label NOT IN ('DD', 'DMS', 'UTM') THEN 'Unknown format'
         ELSE 'Outside envelope' END AS reason
FROM layer_stations
WHERE (CASE WHEN format_label = 'DD' AND org_long_no > -89.3 AND org_long_no < -82.0 AND org_lat_no > 28.1 AND org_lat_no < 32.4 THEN 'DD' WHEN format_label = 'DMS' AND -org_long_no > -891800 AND -org_long_no < -820000 AND org_lat_no > 280600 AND org_lat_no < 322400 THEN 'DMS' WHEN format_label = 'UTM' AND org_long_no > 278384 AND org_long_no < 970683 AND org_lat_no > 3113692 AND org_lat_no < 3592337 THEN 'UTM' END) IS NULL
