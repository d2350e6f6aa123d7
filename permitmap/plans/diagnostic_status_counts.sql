-- Positions projected to UTM zone 16N on GRS80 (Krueger series, fourth order).
WITH proj AS (
    SELECT p.*, s.long_no, s.lat_no, s.crdnt_cd FROM reg_proj p
    JOIN (SELECT cur_id, min(stn_id) AS stn_id FROM proj_stn GROUP BY cur_id) f ON f.cur_id = p.cur_id
    JOIN stn s ON s.stn_id = f.stn_id
    LEFT JOIN ref_codes g ON g.tp_id = p.proj_stg_cd
    LEFT JOIN ref_codes r ON r.tp_id = p.proj_rcmmd_cd
    WHERE p.fac_rule_id = 498 AND g.tp_dsc != 'RESC'
      AND r.tp_dsc NOT IN ('Administrative Denial', 'Substantive Denial', 'Withdrawn')
), base AS (
    SELECT p.cur_id, f.stn_id, p.long_no AS rx, p.lat_no AS ry, c1.tp_dsc AS code,
        p.wp_long_no AS ox, p.wp_lat_no AS oy, c2.tp_dsc AS code_old
    FROM proj p
    JOIN (SELECT cur_id, min(stn_id) AS stn_id FROM proj_stn GROUP BY cur_id) f ON f.cur_id = p.cur_id
    LEFT JOIN ref_codes c1 ON c1.tp_id = p.crdnt_cd
    LEFT JOIN ref_codes c2 ON c2.tp_id = p.wp_crdnt_cd
),
n1_r AS (
    SELECT *, CASE WHEN code = 'DD' AND rx > -89.3 AND rx < -82.0 AND ry > 28.1 AND ry < 32.4 THEN 'DD' WHEN code = 'DMS' AND -rx > -891800 AND -rx < -820000 AND ry > 280600 AND ry < 322400 THEN 'DMS' WHEN code = 'UTM' AND rx > 278384 AND rx < 970683 AND ry > 3113692 AND ry < 3592337 THEN 'UTM' END AS route FROM base
), n1_d AS (
    SELECT *, CASE route WHEN 'DD' THEN rx WHEN 'DMS' THEN -(sign(rx) * (floor(abs(rx) / 10000) + (floor(abs(rx) / 100) % 100) / 60 + (abs(rx) % 100) / 3600)) END AS lon,
        CASE route WHEN 'DD' THEN ry WHEN 'DMS' THEN sign(ry) * (floor(abs(ry) / 10000) + (floor(abs(ry) / 100) % 100) / 60 + (abs(ry) % 100) / 3600) END AS lat
    FROM n1_r
), n1_t AS (
    SELECT *, sinh(atanh(sin(radians(lat))) - CAST(0.08181919104281579 AS DOUBLE) * atanh(CAST(0.08181919104281579 AS DOUBLE) * sin(radians(lat)))) AS t,
        radians(lon + 87.0) AS dl
    FROM n1_d
), n1_xe AS (
    SELECT *, atan2(t, cos(dl)) AS xi, atanh(sin(dl) / sqrt(1 + t * t)) AS eta FROM n1_t
), n1 AS (
    SELECT * EXCLUDE (t, dl, xi, eta),
        CASE WHEN route = 'UTM' THEN rx WHEN route IS NOT NULL THEN 500000 + 6364902.1661127405 * (eta + CAST(0.0008377318247344344 AS DOUBLE) * cos(2 * xi) * sinh(2 * eta) + CAST(7.608527788826164e-07 AS DOUBLE) * cos(4 * xi) * sinh(4 * eta) + CAST(1.1976380191731537e-09 AS DOUBLE) * cos(6 * xi) * sinh(6 * eta) + CAST(2.443376242510368e-12 AS DOUBLE) * cos(8 * xi) * sinh(8 * eta)) END AS px,
        CASE WHEN route = 'UTM' THEN ry WHEN route IS NOT NULL THEN 6364902.1661127405 * (xi + CAST(0.0008377318247344344 AS DOUBLE) * sin(2 * xi) * cosh(2 * eta) + CAST(7.608527788826164e-07 AS DOUBLE) * sin(4 * xi) * cosh(4 * eta) + CAST(1.1976380191731537e-09 AS DOUBLE) * sin(6 * xi) * cosh(6 * eta) + CAST(2.443376242510368e-12 AS DOUBLE) * sin(8 * xi) * cosh(8 * eta)) END AS py
    FROM n1_xe
),
n2_r AS (
    SELECT *, CASE WHEN code_old = 'DD' AND ox > -89.3 AND ox < -82.0 AND oy > 28.1 AND oy < 32.4 THEN 'DD' WHEN code_old = 'DMS' AND -ox > -891800 AND -ox < -820000 AND oy > 280600 AND oy < 322400 THEN 'DMS' WHEN code_old = 'UTM' AND ox > 278384 AND ox < 970683 AND oy > 3113692 AND oy < 3592337 THEN 'UTM' END AS route_o FROM n1
), n2_d AS (
    SELECT *, CASE route_o WHEN 'DD' THEN ox WHEN 'DMS' THEN -(sign(ox) * (floor(abs(ox) / 10000) + (floor(abs(ox) / 100) % 100) / 60 + (abs(ox) % 100) / 3600)) END AS lon_o,
        CASE route_o WHEN 'DD' THEN oy WHEN 'DMS' THEN sign(oy) * (floor(abs(oy) / 10000) + (floor(abs(oy) / 100) % 100) / 60 + (abs(oy) % 100) / 3600) END AS lat_o
    FROM n2_r
), n2_t AS (
    SELECT *, sinh(atanh(sin(radians(lat_o))) - CAST(0.08181919104281579 AS DOUBLE) * atanh(CAST(0.08181919104281579 AS DOUBLE) * sin(radians(lat_o)))) AS t_o,
        radians(lon_o + 87.0) AS dl_o
    FROM n2_d
), n2_xe AS (
    SELECT *, atan2(t_o, cos(dl_o)) AS xi_o, atanh(sin(dl_o) / sqrt(1 + t_o * t_o)) AS eta_o FROM n2_t
), n2 AS (
    SELECT * EXCLUDE (t_o, dl_o, xi_o, eta_o),
        CASE WHEN route_o = 'UTM' THEN ox WHEN route_o IS NOT NULL THEN 500000 + 6364902.1661127405 * (eta_o + CAST(0.0008377318247344344 AS DOUBLE) * cos(2 * xi_o) * sinh(2 * eta_o) + CAST(7.608527788826164e-07 AS DOUBLE) * cos(4 * xi_o) * sinh(4 * eta_o) + CAST(1.1976380191731537e-09 AS DOUBLE) * cos(6 * xi_o) * sinh(6 * eta_o) + CAST(2.443376242510368e-12 AS DOUBLE) * cos(8 * xi_o) * sinh(8 * eta_o)) END AS px_o,
        CASE WHEN route_o = 'UTM' THEN oy WHEN route_o IS NOT NULL THEN 6364902.1661127405 * (xi_o + CAST(0.0008377318247344344 AS DOUBLE) * sin(2 * xi_o) * cosh(2 * eta_o) + CAST(7.608527788826164e-07 AS DOUBLE) * sin(4 * xi_o) * cosh(4 * eta_o) + CAST(1.1976380191731537e-09 AS DOUBLE) * sin(6 * xi_o) * cosh(6 * eta_o) + CAST(2.443376242510368e-12 AS DOUBLE) * sin(8 * xi_o) * cosh(8 * eta_o)) END AS py_o
    FROM n2_xe
),
rows AS (
    SELECT n2.*
    FROM n2 LEFT JOIN cmplnc_item c ON c.cur_id = n2.cur_id AND c.sbmt_stn_id = n2.stn_id
), graded AS (
    SELECT CASE WHEN px_o IS NULL AND px IS NULL THEN 'Missing: Both' WHEN px IS NULL THEN 'Missing: New'
        WHEN px_o IS NULL THEN 'Missing: Old' WHEN px_o = px AND py_o = py THEN 'Same' ELSE 'Moved' END AS diag_status_move,
        CASE WHEN (CASE WHEN rx IS NULL THEN 'Missing' WHEN code IS NULL OR code NOT IN ('DD', 'DMS', 'UTM') THEN 'Invalid: Unknown coord code' WHEN code = 'DD' AND rx < -89.3 THEN 'Invalid: Too small' WHEN code = 'DD' AND rx > -82.0 THEN 'Invalid: Too large' WHEN code = 'DMS' AND -rx < -891800 THEN 'Invalid: Too small' WHEN code = 'DMS' AND -rx > -820000 THEN 'Invalid: Too large' WHEN code = 'UTM' AND rx < 278384 THEN 'Invalid: Too small' WHEN code = 'UTM' AND rx > 970683 THEN 'Invalid: Too large' ELSE 'Valid' END) = 'Valid' AND (CASE WHEN ry IS NULL THEN 'Missing' WHEN code IS NULL OR code NOT IN ('DD', 'DMS', 'UTM') THEN 'Invalid: Unknown coord code' WHEN code = 'DD' AND ry < 28.1 THEN 'Invalid: Too small' WHEN code = 'DD' AND ry > 32.4 THEN 'Invalid: Too large' WHEN code = 'DMS' AND ry < 280600 THEN 'Invalid: Too small' WHEN code = 'DMS' AND ry > 322400 THEN 'Invalid: Too large' WHEN code = 'UTM' AND ry < 3113692 THEN 'Invalid: Too small' WHEN code = 'UTM' AND ry > 3592337 THEN 'Invalid: Too large' ELSE 'Valid' END) = 'Valid' THEN 'Valid' WHEN (CASE WHEN rx IS NULL THEN 'Missing' WHEN code IS NULL OR code NOT IN ('DD', 'DMS', 'UTM') THEN 'Invalid: Unknown coord code' WHEN code = 'DD' AND rx < -89.3 THEN 'Invalid: Too small' WHEN code = 'DD' AND rx > -82.0 THEN 'Invalid: Too large' WHEN code = 'DMS' AND -rx < -891800 THEN 'Invalid: Too small' WHEN code = 'DMS' AND -rx > -820000 THEN 'Invalid: Too large' WHEN code = 'UTM' AND rx < 278384 THEN 'Invalid: Too small' WHEN code = 'UTM' AND rx > 970683 THEN 'Invalid: Too large' ELSE 'Valid' END) = 'Missing' AND (CASE WHEN ry IS NULL THEN 'Missing' WHEN code IS NULL OR code NOT IN ('DD', 'DMS', 'UTM') THEN 'Invalid: Unknown coord code' WHEN code = 'DD' AND ry < 28.1 THEN 'Invalid: Too small' WHEN code = 'DD' AND ry > 32.4 THEN 'Invalid: Too large' WHEN code = 'DMS' AND ry < 280600 THEN 'Invalid: Too small' WHEN code = 'DMS' AND ry > 322400 THEN 'Invalid: Too large' WHEN code = 'UTM' AND ry < 3113692 THEN 'Invalid: Too small' WHEN code = 'UTM' AND ry > 3592337 THEN 'Invalid: Too large' ELSE 'Valid' END) = 'Missing' THEN 'Missing' ELSE 'Invalid' END AS diag_status_ll,
        CASE WHEN (CASE WHEN ox IS NULL THEN 'Missing' WHEN code_old IS NULL OR code_old NOT IN ('DD', 'DMS', 'UTM') THEN 'Invalid: Unknown coord code' WHEN code_old = 'DD' AND ox < -89.3 THEN 'Invalid: Too small' WHEN code_old = 'DD' AND ox > -82.0 THEN 'Invalid: Too large' WHEN code_old = 'DMS' AND -ox < -891800 THEN 'Invalid: Too small' WHEN code_old = 'DMS' AND -ox > -820000 THEN 'Invalid: Too large' WHEN code_old = 'UTM' AND ox < 278384 THEN 'Invalid: Too small' WHEN code_old = 'UTM' AND ox > 970683 THEN 'Invalid: Too large' ELSE 'Valid' END) = 'Valid' AND (CASE WHEN oy IS NULL THEN 'Missing' WHEN code_old IS NULL OR code_old NOT IN ('DD', 'DMS', 'UTM') THEN 'Invalid: Unknown coord code' WHEN code_old = 'DD' AND oy < 28.1 THEN 'Invalid: Too small' WHEN code_old = 'DD' AND oy > 32.4 THEN 'Invalid: Too large' WHEN code_old = 'DMS' AND oy < 280600 THEN 'Invalid: Too small' WHEN code_old = 'DMS' AND oy > 322400 THEN 'Invalid: Too large' WHEN code_old = 'UTM' AND oy < 3113692 THEN 'Invalid: Too small' WHEN code_old = 'UTM' AND oy > 3592337 THEN 'Invalid: Too large' ELSE 'Valid' END) = 'Valid' THEN 'Valid' WHEN (CASE WHEN ox IS NULL THEN 'Missing' WHEN code_old IS NULL OR code_old NOT IN ('DD', 'DMS', 'UTM') THEN 'Invalid: Unknown coord code' WHEN code_old = 'DD' AND ox < -89.3 THEN 'Invalid: Too small' WHEN code_old = 'DD' AND ox > -82.0 THEN 'Invalid: Too large' WHEN code_old = 'DMS' AND -ox < -891800 THEN 'Invalid: Too small' WHEN code_old = 'DMS' AND -ox > -820000 THEN 'Invalid: Too large' WHEN code_old = 'UTM' AND ox < 278384 THEN 'Invalid: Too small' WHEN code_old = 'UTM' AND ox > 970683 THEN 'Invalid: Too large' ELSE 'Valid' END) = 'Missing' AND (CASE WHEN oy IS NULL THEN 'Missing' WHEN code_old IS NULL OR code_old NOT IN ('DD', 'DMS', 'UTM') THEN 'Invalid: Unknown coord code' WHEN code_old = 'DD' AND oy < 28.1 THEN 'Invalid: Too small' WHEN code_old = 'DD' AND oy > 32.4 THEN 'Invalid: Too large' WHEN code_old = 'DMS' AND oy < 280600 THEN 'Invalid: Too small' WHEN code_old = 'DMS' AND oy > 322400 THEN 'Invalid: Too large' WHEN code_old = 'UTM' AND oy < 3113692 THEN 'Invalid: Too small' WHEN code_old = 'UTM' AND oy > 3592337 THEN 'Invalid: Too large' ELSE 'Valid' END) = 'Missing' THEN 'Missing' ELSE 'Invalid' END AS diag_status_ll_old,
        CASE WHEN code IS NULL AND rx IS NOT NULL AND ry IS NOT NULL THEN
            CASE WHEN (CASE WHEN rx > -89.3 AND rx < -82.0 AND ry > 28.1 AND ry < 32.4 THEN 'DD' WHEN -rx > -891800 AND -rx < -820000 AND ry > 280600 AND ry < 322400 THEN 'DMS' WHEN rx > 278384 AND rx < 970683 AND ry > 3113692 AND ry < 3592337 THEN 'UTM' ELSE 'Invalid' END) IN ('DD', 'DMS', 'UTM') THEN 'Valid' ELSE 'Invalid' END
        END AS diag_status_coord_code_salvage
    FROM rows
)
SELECT diag_status_move, diag_status_ll, diag_status_ll_old, diag_status_coord_code_salvage, count(*) AS rows
FROM graded
GROUP BY ALL
