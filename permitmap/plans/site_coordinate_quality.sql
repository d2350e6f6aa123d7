-- Grades of every ERP site's coordinates and the format inferred where it is missing.
WITH s AS (
    SELECT p.site_id, p.long_no, p.lat_no, r.tp_dsc AS format_label
    FROM proj_site p LEFT JOIN ref_codes r ON r.tp_id = p.crdnt_cd
), g AS (
    SELECT *,
        CASE WHEN long_no IS NULL THEN 'Missing'
            WHEN format_label IS NULL OR format_label NOT IN ('DD', 'DMS', 'UTM') THEN 'Invalid: Unknown coord code'
            WHEN format_label = 'DD' AND long_no < -89.3 THEN 'Invalid: Too small'
            WHEN format_label = 'DD' AND long_no > -82.0 THEN 'Invalid: Too large'
            WHEN format_label = 'DMS' AND -long_no < -891800 THEN 'Invalid: Too small'
            WHEN format_label = 'DMS' AND -long_no > -820000 THEN 'Invalid: Too large'
            WHEN format_label = 'UTM' AND long_no < 278384 THEN 'Invalid: Too small'
            WHEN format_label = 'UTM' AND long_no > 970683 THEN 'Invalid: Too large'
            ELSE 'Valid' END AS sx,
        CASE WHEN lat_no IS NULL THEN 'Missing'
            WHEN format_label IS NULL OR format_label NOT IN ('DD', 'DMS', 'UTM') THEN 'Invalid: Unknown coord code'
            WHEN format_label = 'DD' AND lat_no < 28.1 THEN 'Invalid: Too small'
            WHEN format_label = 'DD' AND lat_no > 32.4 THEN 'Invalid: Too large'
            WHEN format_label = 'DMS' AND lat_no < 280600 THEN 'Invalid: Too small'
            WHEN format_label = 'DMS' AND lat_no > 322400 THEN 'Invalid: Too large'
            WHEN format_label = 'UTM' AND lat_no < 3113692 THEN 'Invalid: Too small'
            WHEN format_label = 'UTM' AND lat_no > 3592337 THEN 'Invalid: Too large'
            ELSE 'Valid' END AS sy
    FROM s
)
SELECT site_id, format_label, sx AS status_longitude, sy AS status_latitude,
    CASE WHEN sx = 'Valid' AND sy = 'Valid' THEN 'Valid' WHEN sx = 'Missing' AND sy = 'Missing' THEN 'Missing' ELSE 'Invalid' END AS status_ll,
    CASE WHEN format_label IS NULL THEN 'Missing' WHEN format_label IN ('DD', 'DMS', 'UTM') THEN 'Valid' ELSE 'Invalid' END AS status_coord_code,
    CASE WHEN format_label IS NULL AND long_no IS NOT NULL AND lat_no IS NOT NULL THEN
        CASE WHEN long_no > -89.3 AND long_no < -82.0 AND lat_no > 28.1 AND lat_no < 32.4 THEN 'DD' WHEN -long_no > -891800 AND -long_no < -820000 AND lat_no > 280600 AND lat_no < 322400 THEN 'DMS' WHEN long_no > 278384 AND long_no < 970683 AND lat_no > 3113692 AND lat_no < 3592337 THEN 'UTM' ELSE 'Invalid' END END AS inferred_format
FROM g
