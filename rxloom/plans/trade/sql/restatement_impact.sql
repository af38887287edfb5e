-- uses: trade_figures
WITH ends AS (
    SELECT *,
           history_id = min(history_id) OVER (PARTITION BY src_id) AS is_first,
           history_id = max(history_id) OVER (PARTITION BY src_id) AS is_latest
    FROM trade_figures
)
SELECT brand, sale_month,
       count(*) FILTER (is_first) AS first_records,
       count(*) FILTER (is_latest) AS latest_records,
       coalesce(sum(units) FILTER (is_first), 0) AS first_units,
       coalesce(sum(units) FILTER (is_latest), 0) AS latest_units,
       latest_units - first_units AS units_change,
       coalesce(sum(amount) FILTER (is_first), 0) AS first_amount,
       coalesce(sum(amount) FILTER (is_latest), 0) AS latest_amount
FROM ends
WHERE is_first OR is_latest
GROUP BY brand, sale_month
