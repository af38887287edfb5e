WITH accounts AS (
    SELECT product_id, date_trunc('quarter', transaction_date)::DATE AS sale_quarter, entity_id,
           sum(qty) AS qty
    FROM staged_sales
    WHERE coalesce(entity_type, 2) = 2 AND is_excluded = 0
      AND COLUMNS(['entity_id', 'product_id', 'transaction_date', 'qty']) IS NOT NULL
    GROUP BY ALL
)
SELECT product_id, sale_quarter,
       row_number() OVER (PARTITION BY product_id, sale_quarter ORDER BY qty DESC, entity_id)::INT
           AS account_rank,
       entity_id, entity_name, qty
FROM accounts
LEFT JOIN entity_master USING (entity_id)
QUALIFY account_rank <= 10
