WITH edges AS (
    SELECT *, parent_id IN (SELECT entity_id FROM entity_master WHERE entity_type = 2) AS is_known
    FROM org_edges
    WHERE upper(rtrim(child_type, ' ')) = 'OUTLET' AND child_id IS NOT NULL
)
SELECT child_id AS outlet_entity_id,
       coalesce(first(parent_id ORDER BY override_flag DESC NULLS LAST, parent_id)
                    FILTER (is_known), child_id) AS entity_id,
       count(DISTINCT parent_id) FILTER (is_known)::INT AS known_parents,
       (SELECT coalesce(sum(s.qty), 0) FROM staged_sales s WHERE s.entity_id = child_id) AS qty
FROM edges
GROUP BY child_id
