-- The amounts that the buyers' profiles are made of.
SELECT entity_id, product_id, sum(qty) AS qty
FROM staged_sales
WHERE entity_id IS NOT NULL AND product_id IS NOT NULL AND qty > 0
GROUP BY ALL
