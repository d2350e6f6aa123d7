-- Well inventory layer rows (all columns but objectid); packed DMS positions projected to UTM zone 16N on GRS80 (Krueger series, fourth order).
WITH inv AS (
    SELECT *, 'DMS' AS code FROM well_inv
), located_r AS (
    SELECT *, CASE WHEN code = 'DD' AND longitude > -89.3 AND longitude < -82.0 AND latitude > 28.1 AND latitude < 32.4 THEN 'DD' WHEN code = 'DMS' AND -longitude > -891800 AND -longitude < -820000 AND latitude > 280600 AND latitude < 322400 THEN 'DMS' WHEN code = 'UTM' AND longitude > 278384 AND longitude < 970683 AND latitude > 3113692 AND latitude < 3592337 THEN 'UTM' END AS route FROM inv
), located_d AS (
    SELECT *, CASE route WHEN 'DD' THEN longitude WHEN 'DMS' THEN -(sign(longitude) * (floor(abs(longitude) / 10000) + (floor(abs(longitude) / 100) % 100) / 60 + (abs(longitude) % 100) / 3600)) END AS lon,
        CASE route WHEN 'DD' THEN latitude WHEN 'DMS' THEN sign(latitude) * (floor(abs(latitude) / 10000) + (floor(abs(latitude) / 100) % 100) / 60 + (abs(latitude) % 100) / 3600) END AS lat
    FROM located_r
), located_t AS (
    SELECT *, sinh(atanh(sin(radians(lat))) - CAST(0.08181919104281579 AS DOUBLE) * atanh(CAST(0.08181919104281579 AS DOUBLE) * sin(radians(lat)))) AS t,
        radians(lon + 87.0) AS dl
    FROM located_d
), located_xe AS (
    SELECT *, atan2(t, cos(dl)) AS xi, atanh(sin(dl) / sqrt(1 + t * t)) AS eta FROM located_t
), located AS (
    SELECT * EXCLUDE (t, dl, xi, eta),
        CASE WHEN route = 'UTM' THEN longitude WHEN route IS NOT NULL THEN 500000 + 6364902.1661127405 * (eta + CAST(0.0008377318247344344 AS DOUBLE) * cos(2 * xi) * sinh(2 * eta) + CAST(7.608527788826164e-07 AS DOUBLE) * cos(4 * xi) * sinh(4 * eta) + CAST(1.1976380191731537e-09 AS DOUBLE) * cos(6 * xi) * sinh(6 * eta) + CAST(2.443376242510368e-12 AS DOUBLE) * cos(8 * xi) * sinh(8 * eta)) END AS px,
        CASE WHEN route = 'UTM' THEN latitude WHEN route IS NOT NULL THEN 6364902.1661127405 * (xi + CAST(0.0008377318247344344 AS DOUBLE) * sin(2 * xi) * cosh(2 * eta) + CAST(7.608527788826164e-07 AS DOUBLE) * sin(4 * xi) * cosh(4 * eta) + CAST(1.1976380191731537e-09 AS DOUBLE) * sin(6 * xi) * cosh(6 * eta) + CAST(2.443376242510368e-12 AS DOUBLE) * sin(8 * xi) * cosh(8 * eta)) END AS py
    FROM located_xe
)
SELECT px AS shape_x, py AS shape_y, wi_id, NULLIF(site_id, '') AS site_id, NULLIF(site_type, '') AS site_type,
    NULLIF(well_name, '') AS well_name, NULLIF(first_name, '') AS first_name, NULLIF(last_name, '') AS last_name,
    depth_of_well AS well_depth, depth_of_casing AS casing_depth, use_permit,
    NULLIF(construction_permit, '') AS cps_permit, NULLIF(state_id, '') AS state_id, spcap, calc_trans,
    CASE WHEN loc_method IN (1, 8) THEN 'GIS' WHEN loc_method IN (2, 3) THEN 'GPS'
         WHEN loc_method IN (0, 4, 5, 6, 7) THEN 'Other' END AS loc_method
FROM located
