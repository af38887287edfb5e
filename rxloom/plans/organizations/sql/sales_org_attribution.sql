SELECT row_id, feed_id, product_id, transaction_date, qty, s.entity_id,
       m.entity_id AS organization_id, m.parent_id, m.grandparent_id
FROM staged_sales s
LEFT JOIN org_edges e
       ON e.child_id = s.entity_id AND upper(rtrim(child_type, ' ')) = 'PRESCRIBER'
      AND upper(rtrim(primary_flag, ' ')) = 'Y'
LEFT JOIN entity_master m
       ON m.entity_type = 2 AND m.entity_id = if(s.entity_type <> 2, e.parent_id, s.entity_id)
