SELECT DISTINCT child_id, parent_id
FROM org_edges
WHERE child_id IS NOT NULL AND parent_id IS NOT NULL
  AND upper(rtrim(child_type, ' ')) IS DISTINCT FROM 'PRESCRIBER'
