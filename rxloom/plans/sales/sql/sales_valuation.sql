-- uses: typed_trade
WITH quotes AS (
    SELECT DISTINCT ON (pack, sale_day) pack, sale_day, history_id, distributor,
           -- Whole numbers keep the rounding exact.
           (((historic * 10000)::HUGEINT * 20000 + (units * 10000)::HUGEINT)
               // (2 * (units * 10000)::HUGEINT))::DECIMAL(24,0) * 0.0001 AS unit_price
    FROM typed_trade
    WHERE units > 0 AND historic > 0
    ORDER BY history_id DESC
),
sales AS (
    SELECT *, row_number() OVER () AS sale,
           CASE WHEN rtrim(product_code, ' ') <> ''
                THEN right(repeat('0', 10) || replace(upper(rtrim(product_code, ' ')), '-', ''), 11)
           END AS pack
    FROM staged_sales
)
SELECT row_id, feed_id, entity_id, s.pack AS product_code, transaction_date, qty,
       history_id AS price_history_id, sale_day AS price_date, distributor, unit_price,
       qty * unit_price::DECIMAL(20,4) AS amount
FROM sales s
LEFT JOIN quotes q ON q.pack = s.pack AND abs(sale_day - transaction_date) <= 30
QUALIFY row_number() OVER (
    PARTITION BY sale ORDER BY sale_day > transaction_date, abs(sale_day - transaction_date)
) = 1
