SELECT x.feed_id, upper(rtrim(provider_identifier, ' ')) AS provider_identifier,
       x.entity_id AS outlet_entity_id, best.parent_id AS edge_parent_id,
       coalesce(best.parent_id, x.entity_id) AS entity_id, upper(rtrim(org_type, ' ')) AS org_type
FROM outlet_xref x
LEFT JOIN (
    SELECT DISTINCT ON (child_id) child_id, e.parent_id, org_type
    FROM org_edges e
    JOIN entity_master m ON m.entity_id = e.parent_id AND m.entity_type = 2
    WHERE upper(rtrim(child_type, ' ')) = 'OUTLET'
    ORDER BY child_id, override_flag DESC NULLS LAST, e.parent_id
) best ON child_id = x.entity_id
