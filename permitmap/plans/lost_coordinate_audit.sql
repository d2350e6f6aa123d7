-- Stations whose current ordinate is missing while the original one survives.
SELECT s.stn_id, s.long_no, s.org_long_no, s.lat_no, s.org_lat_no, r.tp_dsc
FROM stn s JOIN ref_codes r ON r.tp_id = s.crdnt_cd
WHERE (s.long_no IS NULL AND s.org_long_no IS NOT NULL AND s.org_long_no <> 0)
   OR (s.lat_no IS NULL AND s.org_lat_no IS NOT NULL AND s.org_lat_no <> 0)
