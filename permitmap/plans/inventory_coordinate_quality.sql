-- Grades of the inventory's packed DMS coordinates (longitude stored positive, west implied).
WITH g AS (
    SELECT wi_id, longitude, latitude,
        CASE WHEN longitude IS NULL THEN 'Missing'
            WHEN -longitude < -891800 THEN 'Invalid: Too small'
            WHEN -longitude > -820000 THEN 'Invalid: Too large'
            ELSE 'Valid' END AS sx,
        CASE WHEN latitude IS NULL THEN 'Missing'
            WHEN latitude < 280600 THEN 'Invalid: Too small'
            WHEN latitude > 322400 THEN 'Invalid: Too large'
            ELSE 'Valid' END AS sy
    FROM well_inv
)
SELECT wi_id, sx AS status_longitude, sy AS status_latitude,
    CASE WHEN sx = 'Valid' AND sy = 'Valid' THEN 'Valid' WHEN sx = 'Missing' AND sy = 'Missing' THEN 'Missing' ELSE 'Invalid' END AS status_ll,
    coalesce(-longitude > -891800 AND -longitude < -820000 AND latitude > 280600 AND latitude < 322400, false) AS located
FROM g
