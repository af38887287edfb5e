-- uses: typed_stock
WITH arrivals AS (
    SELECT 'staged_sales' AS source_table, transaction_date AS day, loaded_at FROM staged_sales
    UNION ALL
    SELECT 'trade_history', try_cast(sale_date AS DATE), loaded_at FROM trade_history
    WHERE regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND sale_date > '0001'
    UNION ALL
    SELECT 'site_inventory', inv_date, loaded_at FROM typed_stock
    UNION ALL
    SELECT 'status_log', status_date, loaded_at FROM status_log
)
SELECT source_table, date_trunc('month', day)::DATE AS event_month,
       count(*) AS row_count, count(*) FILTER (days > 3) AS late_rows,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.99) AS p99_days,
       max(days)::INT AS max_days
FROM (SELECT *, loaded_at::DATE - day AS days FROM arrivals WHERE day IS NOT NULL)
GROUP BY ALL
