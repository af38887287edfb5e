SELECT row_id, feed_id, product_id, transaction_date, qty, s.entity_id,
       (SELECT min(label) FROM lookups WHERE list_name = 'product' AND product_id = s.product_id)
           AS product_name,
       m.entity_id AS organization_id, parent_id, grandparent_id
FROM staged_sales s
LEFT JOIN entity_master m
       ON m.entity_type = 2 AND m.entity_id = if(s.entity_type <> 2, NULL, s.entity_id)
