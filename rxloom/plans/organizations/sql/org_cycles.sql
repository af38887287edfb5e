-- uses: hierarchy_edges, org_ancestors
SELECT child_id, parent_id, distance + 1 AS cycle_length
FROM hierarchy_edges
JOIN org_ancestors ON entity_id = parent_id AND ancestor_id = child_id
UNION ALL
SELECT child_id, parent_id, 1 FROM hierarchy_edges WHERE child_id = parent_id
