SELECT x.feed_id, upper(rtrim(provider_identifier, ' ')) AS provider_identifier,
       x.entity_id AS outlet_entity_id, e.parent_id AS edge_parent_id,
       coalesce(m.entity_id, x.entity_id) AS entity_id, upper(rtrim(org_type, ' ')) AS org_type
FROM outlet_xref x
LEFT JOIN (SELECT DISTINCT child_id, parent_id FROM org_edges
           WHERE upper(rtrim(child_type, ' ')) = 'OUTLET') e ON e.child_id = x.entity_id
LEFT JOIN entity_master m ON m.entity_id = e.parent_id AND m.entity_type = 2
