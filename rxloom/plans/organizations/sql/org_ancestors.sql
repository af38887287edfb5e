-- uses: hierarchy_edges
-- A breadth-first search from every entity, which carries the list of what it has seen.
WITH RECURSIVE search AS (
    SELECT DISTINCT child_id AS entity_id, 0 AS distance, [child_id] AS frontier, [child_id] AS seen
    FROM hierarchy_edges
    UNION ALL
    SELECT entity_id, distance + 1, list(DISTINCT parent_id), seen || list(DISTINCT parent_id)
    FROM (SELECT *, unnest(frontier) AS child_id FROM search)
    JOIN hierarchy_edges USING (child_id)
    WHERE NOT list_contains(seen, parent_id)
    GROUP BY entity_id, distance, seen
)
SELECT *, ancestor_id NOT IN (SELECT child_id FROM hierarchy_edges WHERE child_id <> parent_id)
              AS is_root
FROM (SELECT entity_id, unnest(frontier) AS ancestor_id, distance FROM search WHERE distance > 0)
