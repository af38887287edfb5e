WITH sales AS (
    SELECT *, transaction_date - (isodow(transaction_date) - 1)::INT AS week_start,
           loaded_at >= week_start + INTERVAL 14 DAY AS is_late
    FROM staged_sales
    WHERE transaction_date IS NOT NULL
)
SELECT week_start, product_id,
       count(*) FILTER (NOT is_late) AS row_count,
       coalesce(sum(qty) FILTER (NOT is_late), 0) AS qty,
       count(*) FILTER (is_late) AS late_rows,
       coalesce(sum(qty) FILTER (is_late), 0) AS late_qty
FROM sales
GROUP BY ALL
