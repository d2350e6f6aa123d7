-- Stations inside basin polygons: even-odd ray casting per ring, edges count as inside.
WITH s AS (
    SELECT s.stn_id, s.long_no, s.lat_no, r.tp_dsc AS format_label
    FROM stn s LEFT JOIN ref_codes r ON r.tp_id = s.crdnt_cd
), located_r AS (
    SELECT *, CASE WHEN format_label = 'DD' AND long_no > -89.3 AND long_no < -82.0 AND lat_no > 28.1 AND lat_no < 32.4 THEN 'DD' WHEN format_label = 'DMS' AND -long_no > -891800 AND -long_no < -820000 AND lat_no > 280600 AND lat_no < 322400 THEN 'DMS' WHEN format_label = 'UTM' AND long_no > 278384 AND long_no < 970683 AND lat_no > 3113692 AND lat_no < 3592337 THEN 'UTM' END AS route FROM s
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
points AS (
    SELECT stn_id, px AS shape_x, py AS shape_y FROM located WHERE route IS NOT NULL
), pairs AS (
    SELECT p.stn_id, b.basin_id, p.shape_x AS px, p.shape_y AS py, b.shape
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
SELECT c.stn_id, c.basin_id, p.shape_x, p.shape_y
FROM contained c JOIN points p ON p.stn_id = c.stn_id
