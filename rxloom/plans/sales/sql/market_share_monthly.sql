-- uses: sales_fact_load
WITH shares AS (
    SELECT *, sum(qty) OVER (PARTITION BY market, sale_month) AS market_qty,
           qty::DOUBLE / nullif(market_qty, 0)::DOUBLE AS share
    FROM (
        SELECT market, date_trunc('month', transaction_date)::DATE AS sale_month, product_id,
               coalesce(sum(qty), 0) AS qty
        FROM sales_fact_load
        WHERE is_excluded = 0 AND market IS NOT NULL AND product_id IS NOT NULL
          AND transaction_date IS NOT NULL
        GROUP BY ALL
    )
)
SELECT s.*, earlier.share AS previous_share
FROM shares s
LEFT JOIN shares earlier
       ON earlier.market = s.market AND earlier.product_id = s.product_id
      AND earlier.sale_month + INTERVAL 1 MONTH = s.sale_month
