-- The four hyphen-separated parts of each permit number; empty parts are NULL.
WITH p AS (
    SELECT cur_id, NULLIF(full_app_no, '') AS a, string_split(NULLIF(full_app_no, ''), '-') AS parts
    FROM reg_proj
)
SELECT cur_id, a AS full_app_no,
    CASE WHEN array_length(parts) >= 2 THEN NULLIF(parts[1], '') END AS permit_type,
    CASE WHEN array_length(parts) >= 3 THEN NULLIF(parts[2], '') END AS county_fips,
    CASE WHEN array_length(parts) >= 4 THEN NULLIF(parts[3], '') END AS official_permit_number,
    NULLIF(CASE WHEN array_length(parts) >= 4 THEN array_to_string(parts[4:], '-') ELSE a END, '') AS sequence_number
FROM p
