SELECT date_trunc('month', transaction_date)::DATE AS sale_month,
       count(*) FILTER (loaded_at < DATE '2021-07-01') AS rows_before,
       count(*) AS rows_after,
       coalesce(sum(qty), 0) AS qty_after,
       rows_after > rows_before AS reloaded
FROM staged_sales
GROUP BY sale_month
