-- uses: hierarchy_edges, org_ancestors
WITH subtrees AS (
    SELECT ancestor_id AS top, entity_id AS member FROM org_ancestors
    UNION
    SELECT parent_id, parent_id FROM hierarchy_edges
)
SELECT top AS entity_id, count(DISTINCT member) AS members,
       coalesce(sum(qty) FILTER (member = top), 0) AS own_qty,
       coalesce(sum(qty), 0) AS subtree_qty,
       count(s.entity_id) AS subtree_rows
FROM subtrees
LEFT JOIN staged_sales s ON s.entity_id = member
GROUP BY top
