-- Positions projected to UTM zone 16N on GRS80 (Krueger series, fourth order).
WITH s AS (
    SELECT s.stn_id, s.wi_id, s.long_no, s.lat_no, r.tp_dsc AS code
    FROM stn s LEFT JOIN ref_codes r ON r.tp_id = s.crdnt_cd
    WHERE s.wi_id IS NOT NULL
), w AS (
    SELECT DISTINCT wi_id, longitude, latitude, 'DMS' AS code_o FROM well_inv
), j AS (
    SELECT s.*, w.longitude, w.latitude, w.code_o FROM s JOIN w ON w.wi_id = s.wi_id
),
c1_r AS (
    SELECT *, CASE WHEN code = 'DD' AND long_no > -89.3 AND long_no < -82.0 AND lat_no > 28.1 AND lat_no < 32.4 THEN 'DD' WHEN code = 'DMS' AND -long_no > -891800 AND -long_no < -820000 AND lat_no > 280600 AND lat_no < 322400 THEN 'DMS' WHEN code = 'UTM' AND long_no > 278384 AND long_no < 970683 AND lat_no > 3113692 AND lat_no < 3592337 THEN 'UTM' END AS route FROM j
), c1_d AS (
    SELECT *, CASE route WHEN 'DD' THEN long_no WHEN 'DMS' THEN -(sign(long_no) * (floor(abs(long_no) / 10000) + (floor(abs(long_no) / 100) % 100) / 60 + (abs(long_no) % 100) / 3600)) END AS lon,
        CASE route WHEN 'DD' THEN lat_no WHEN 'DMS' THEN sign(lat_no) * (floor(abs(lat_no) / 10000) + (floor(abs(lat_no) / 100) % 100) / 60 + (abs(lat_no) % 100) / 3600) END AS lat
    FROM c1_r
), c1_t AS (
    SELECT *, sinh(atanh(sin(radians(lat))) - CAST(0.08181919104281579 AS DOUBLE) * atanh(CAST(0.08181919104281579 AS DOUBLE) * sin(radians(lat)))) AS t,
        radians(lon + 87.0) AS dl
    FROM c1_d
), c1_xe AS (
    SELECT *, atan2(t, cos(dl)) AS xi, atanh(sin(dl) / sqrt(1 + t * t)) AS eta FROM c1_t
), c1 AS (
    SELECT * EXCLUDE (t, dl, xi, eta),
        CASE WHEN route = 'UTM' THEN long_no WHEN route IS NOT NULL THEN 500000 + 6364902.1661127405 * (eta + CAST(0.0008377318247344344 AS DOUBLE) * cos(2 * xi) * sinh(2 * eta) + CAST(7.608527788826164e-07 AS DOUBLE) * cos(4 * xi) * sinh(4 * eta) + CAST(1.1976380191731537e-09 AS DOUBLE) * cos(6 * xi) * sinh(6 * eta) + CAST(2.443376242510368e-12 AS DOUBLE) * cos(8 * xi) * sinh(8 * eta)) END AS px,
        CASE WHEN route = 'UTM' THEN lat_no WHEN route IS NOT NULL THEN 6364902.1661127405 * (xi + CAST(0.0008377318247344344 AS DOUBLE) * sin(2 * xi) * cosh(2 * eta) + CAST(7.608527788826164e-07 AS DOUBLE) * sin(4 * xi) * cosh(4 * eta) + CAST(1.1976380191731537e-09 AS DOUBLE) * sin(6 * xi) * cosh(6 * eta) + CAST(2.443376242510368e-12 AS DOUBLE) * sin(8 * xi) * cosh(8 * eta)) END AS py
    FROM c1_xe
),
c2_r AS (
    SELECT *, CASE WHEN code_o = 'DD' AND longitude > -89.3 AND longitude < -82.0 AND latitude > 28.1 AND latitude < 32.4 THEN 'DD' WHEN code_o = 'DMS' AND -longitude > -891800 AND -longitude < -820000 AND latitude > 280600 AND latitude < 322400 THEN 'DMS' WHEN code_o = 'UTM' AND longitude > 278384 AND longitude < 970683 AND latitude > 3113692 AND latitude < 3592337 THEN 'UTM' END AS route_o FROM c1
), c2_d AS (
    SELECT *, CASE route_o WHEN 'DD' THEN longitude WHEN 'DMS' THEN -(sign(longitude) * (floor(abs(longitude) / 10000) + (floor(abs(longitude) / 100) % 100) / 60 + (abs(longitude) % 100) / 3600)) END AS lon_o,
        CASE route_o WHEN 'DD' THEN latitude WHEN 'DMS' THEN sign(latitude) * (floor(abs(latitude) / 10000) + (floor(abs(latitude) / 100) % 100) / 60 + (abs(latitude) % 100) / 3600) END AS lat_o
    FROM c2_r
), c2_t AS (
    SELECT *, sinh(atanh(sin(radians(lat_o))) - CAST(0.08181919104281579 AS DOUBLE) * atanh(CAST(0.08181919104281579 AS DOUBLE) * sin(radians(lat_o)))) AS t_o,
        radians(lon_o + 87.0) AS dl_o
    FROM c2_d
), c2_xe AS (
    SELECT *, atan2(t_o, cos(dl_o)) AS xi_o, atanh(sin(dl_o) / sqrt(1 + t_o * t_o)) AS eta_o FROM c2_t
), c2 AS (
    SELECT * EXCLUDE (t_o, dl_o, xi_o, eta_o),
        CASE WHEN route_o = 'UTM' THEN longitude WHEN route_o IS NOT NULL THEN 500000 + 6364902.1661127405 * (eta_o + CAST(0.0008377318247344344 AS DOUBLE) * cos(2 * xi_o) * sinh(2 * eta_o) + CAST(7.608527788826164e-07 AS DOUBLE) * cos(4 * xi_o) * sinh(4 * eta_o) + CAST(1.1976380191731537e-09 AS DOUBLE) * cos(6 * xi_o) * sinh(6 * eta_o) + CAST(2.443376242510368e-12 AS DOUBLE) * cos(8 * xi_o) * sinh(8 * eta_o)) END AS px_o,
        CASE WHEN route_o = 'UTM' THEN latitude WHEN route_o IS NOT NULL THEN 6364902.1661127405 * (xi_o + CAST(0.0008377318247344344 AS DOUBLE) * sin(2 * xi_o) * cosh(2 * eta_o) + CAST(7.608527788826164e-07 AS DOUBLE) * sin(4 * xi_o) * cosh(4 * eta_o) + CAST(1.1976380191731537e-09 AS DOUBLE) * sin(6 * xi_o) * cosh(6 * eta_o) + CAST(2.443376242510368e-12 AS DOUBLE) * sin(8 * xi_o) * cosh(8 * eta_o)) END AS py_o
    FROM c2_xe
)
SELECT stn_id, wi_id, CASE WHEN px_o IS NULL AND px IS NULL THEN 'Missing: Both' WHEN px IS NULL THEN 'Missing: Station'
        WHEN px_o IS NULL THEN 'Missing: Inventory' WHEN px_o = px AND py_o = py THEN 'Same' ELSE 'Moved' END AS status_move, sqrt((px - px_o) * (px - px_o) + (py - py_o) * (py - py_o)) AS distance
FROM c2
