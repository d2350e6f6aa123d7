-- The smallest linked station of every project.
SELECT cur_id, min(stn_id) AS stn_id FROM proj_stn GROUP BY cur_id
