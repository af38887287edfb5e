-- uses: shelf_reports
WITH reports AS (
    SELECT *, count(*) FILTER (on_hand > 0) OVER in_order AS spell,
           lead(inv_date) OVER in_order AS next_date
    FROM shelf_reports
    WHERE inv_date <= DATE '2021-06-30'
    WINDOW in_order AS (PARTITION BY site, product_code ORDER BY inv_date)
)
SELECT site, product_code, min(inv_date) AS start_date,
       arg_max_null(next_date, inv_date) AS restocked_date,
       count(*)::INT AS empty_reports,
       (coalesce(restocked_date, DATE '2021-06-30') - start_date)::INT AS days_out
FROM reports
WHERE on_hand <= 0
GROUP BY site, product_code, spell
