-- uses: shelf_reports
WITH remainders AS (
    SELECT site, product_code, r.inv_date AS received_date, r.received, later.inv_date,
           greatest(0, least(r.received, later.on_hand - sum(
               if(later.inv_date > r.inv_date AND later.received > 0, later.received, 0)
           ) OVER (PARTITION BY site, product_code, r.inv_date ORDER BY later.inv_date)))
               AS remainder
    FROM shelf_reports r JOIN shelf_reports later USING (site, product_code)
    WHERE r.received > 0 AND later.inv_date BETWEEN r.inv_date AND DATE '2021-06-30'
)
SELECT site, product_code, received_date, received,
       min(inv_date) FILTER (remainder = 0) AS cleared_date,
       if(cleared_date IS NULL, arg_max(remainder, inv_date), 0) AS remaining,
       (coalesce(cleared_date, DATE '2021-06-30') - received_date)::INT AS shelf_days
FROM remainders
GROUP BY 1, 2, 3, 4
