WITH RECURSIVE neighbours AS (
    SELECT DISTINCT a.research_group_id AS node, b.research_group_id AS neighbour
    FROM research_group_link AS a JOIN research_group_link AS b USING (st)
), reached(origin, node) AS (
    SELECT DISTINCT research_group_id, research_group_id FROM research_group_link
    UNION
    SELECT origin, neighbour FROM reached JOIN neighbours USING (node) WHERE neighbour > origin
), clusters AS (
    SELECT node AS research_group_id, min(origin) AS cluster_id FROM reached GROUP BY node
)
SELECT * FROM clusters JOIN (
    SELECT cluster_id, count(DISTINCT research_group_id) AS group_count, count(DISTINCT st) AS ship_to_count
    FROM clusters JOIN research_group_link USING (research_group_id)
    GROUP BY cluster_id
) USING (cluster_id)
