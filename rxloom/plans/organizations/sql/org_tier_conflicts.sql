-- uses: hierarchy_edges
WITH claims AS (
    SELECT entity_id, tier, if(tier = 'parent', m.parent_id, grandparent_id) AS master_id,
           (SELECT list(e.parent_id) FROM hierarchy_edges e
            WHERE e.parent_id <> child_id
              AND child_id = if(tier = 'parent', entity_id, m.parent_id)) AS edge_parents
    FROM entity_master m, (VALUES ('parent'), ('grandparent')) AS tiers(tier)
    WHERE entity_type = 2 AND (tier = 'parent' OR m.parent_id IS NOT NULL)
)
SELECT entity_id, tier, master_id,
       CASE WHEN edge_parents IS NULL AND master_id IS NOT NULL THEN 'no_edge'
            WHEN edge_parents IS NOT NULL AND master_id IS NULL THEN 'tier_missing'
            WHEN NOT list_contains(edge_parents, master_id) THEN 'other_parent' END AS conflict
FROM claims
WHERE conflict IS NOT NULL
