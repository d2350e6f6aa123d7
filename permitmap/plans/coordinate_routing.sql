-- Transverse Mercator to UTM zone 16N on GRS80 (Krueger series, fourth order).
WITH s AS (
    SELECT s.stn_id, s.long_no, s.lat_no, r.tp_dsc AS format_label
    FROM stn s LEFT JOIN ref_codes r ON r.tp_id = s.crdnt_cd
), routed AS (
    SELECT *, CASE WHEN format_label = 'DD' AND long_no > -89.3 AND long_no < -82.0 AND lat_no > 28.1 AND lat_no < 32.4 THEN 'DD'
         WHEN format_label = 'DMS' AND -long_no > -891800 AND -long_no < -820000 AND lat_no > 280600 AND lat_no < 322400 THEN 'DMS'
         WHEN format_label = 'UTM' AND long_no > 278384 AND long_no < 970683 AND lat_no > 3113692 AND lat_no < 3592337 THEN 'UTM' END AS route
    FROM s
), deg AS (
    SELECT *,
        CASE route WHEN 'DD' THEN long_no WHEN 'DMS' THEN -(sign(long_no) * (floor(abs(long_no) / 10000) + (floor(abs(long_no) / 100) % 100) / 60 + (abs(long_no) % 100) / 3600)) END AS lon_deg,
        CASE route WHEN 'DD' THEN lat_no WHEN 'DMS' THEN sign(lat_no) * (floor(abs(lat_no) / 10000) + (floor(abs(lat_no) / 100) % 100) / 60 + (abs(lat_no) % 100) / 3600) END AS lat_deg
    FROM routed
), t1 AS (
    SELECT *,
        sinh(atanh(sin(radians(lat_deg))) - CAST(0.08181919104281579 AS DOUBLE) * atanh(CAST(0.08181919104281579 AS DOUBLE) * sin(radians(lat_deg)))) AS t,
        radians(lon_deg + 87.0) AS dl
    FROM deg
), t2 AS (
    SELECT *, atan2(t, cos(dl)) AS xi, atanh(sin(dl) / sqrt(1 + t * t)) AS eta
    FROM t1
), located AS (
    SELECT *,
        CASE WHEN route = 'UTM' THEN long_no WHEN route IS NOT NULL THEN 500000 + 6364902.1661127405 * (eta + CAST(0.0008377318247344344 AS DOUBLE) * cos(2 * xi) * sinh(2 * eta) + CAST(7.608527788826164e-07 AS DOUBLE) * cos(4 * xi) * sinh(4 * eta) + CAST(1.1976380191731537e-09 AS DOUBLE) * cos(6 * xi) * sinh(6 * eta) + CAST(2.443376242510368e-12 AS DOUBLE) * cos(8 * xi) * sinh(8 * eta)) END AS shape_x,
        CASE WHEN route = 'UTM' THEN lat_no WHEN route IS NOT NULL THEN 6364902.1661127405 * (xi + CAST(0.0008377318247344344 AS DOUBLE) * sin(2 * xi) * cosh(2 * eta) + CAST(7.608527788826164e-07 AS DOUBLE) * sin(4 * xi) * cosh(4 * eta) + CAST(1.1976380191731537e-09 AS DOUBLE) * sin(6 * xi) * cosh(6 * eta) + CAST(2.443376242510368e-12 AS DOUBLE) * sin(8 * xi) * cosh(8 * eta)) END AS shape_y
    FROM t2
)
SELECT stn_id, format_label, route, shape_x, shape_y FROM located
