-- Allocations by basin, year and use; points_in_basins lists the stations in each basin.
WITH alloc AS (SELECT DISTINCT ON (alloc_id) alloc_id, stn_id, alloc_yr, use_lvl_1_tp_cd, alloc_qty FROM proj_alloc)
SELECT p.basin_id, b.basin_nm, a.alloc_yr, nullif(c.tp_dsc, '') AS water_use, count(*) AS allocations,
       count(DISTINCT a.stn_id) AS stations, sum(a.alloc_qty) AS allocation_gpd
FROM alloc a
LEFT JOIN points_in_basins p ON p.stn_id = a.stn_id
LEFT JOIN basins b ON b.basin_id = p.basin_id
LEFT JOIN ref_codes c ON c.tp_id = a.use_lvl_1_tp_cd
GROUP BY ALL
