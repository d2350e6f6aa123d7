-- Packed DMS to signed decimal degrees; longitude is west, so negated.
SELECT wi_id, longitude, latitude,
    -(CASE WHEN abs(longitude) <= 2000000 THEN sign(longitude) * (floor(abs(longitude) / 10000) + (floor(abs(longitude) / 100) % 100) / 60 + (abs(longitude) % 100) / 3600) END) AS longitude_dd,
    CASE WHEN abs(latitude) <= 2000000 THEN sign(latitude) * (floor(abs(latitude) / 10000) + (floor(abs(latitude) / 100) % 100) / 60 + (abs(latitude) % 100) / 3600) END AS latitude_dd
FROM well_inv
