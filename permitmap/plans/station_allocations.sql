-- Mean allocation per site, source, station and use levels, rounded half away from zero.
SELECT site_id, proj_wtr_srce_id, stn_id, use_lvl_1_tp_cd, use_lvl_2_tp_cd, use_lvl_3_tp_cd, use_lvl_4_tp_cd,
    CAST(round(avg(alloc_qty)) AS BIGINT) AS station_allocation_gpd
FROM proj_alloc
GROUP BY site_id, proj_wtr_srce_id, stn_id, use_lvl_1_tp_cd, use_lvl_2_tp_cd, use_lvl_3_tp_cd, use_lvl_4_tp_cd
