-- Permit families: projects connected through related-permit and use-permit references.
WITH RECURSIVE nodes AS (
    SELECT cur_id FROM reg_proj
), links AS (
    SELECT p.cur_id AS a, p.rltd_cur_id AS b FROM reg_proj p JOIN nodes n ON n.cur_id = p.rltd_cur_id
    UNION
    SELECT p.cur_id, p.cup_cur_id FROM reg_proj p JOIN nodes n ON n.cur_id = p.cup_cur_id
), edges AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reach(cur_id, other) AS (
    SELECT cur_id, cur_id FROM nodes
    UNION
    SELECT r.cur_id, e.b FROM reach r JOIN edges e ON e.a = r.other
), groups AS (
    SELECT cur_id, min(other) AS group_id FROM reach GROUP BY cur_id
)
SELECT cur_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
