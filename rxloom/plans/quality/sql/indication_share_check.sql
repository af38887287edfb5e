SELECT upper(rtrim(outlet_id, ' ')) AS outlet_id,
       upper(rtrim(month_id, ' ')) AS month_id,
       right(repeat('0', 10) || upper(rtrim(product_code, ' ')), 11) AS product_code,
       count(*) AS row_count,
       count(*) FILTER (indication_share IS NULL OR indication_share < 0 OR indication_share > 1)
           AS bad_shares,
       coalesce(sum(indication_share), 0) AS share_sum
FROM indication_feed f
WHERE f.outlet_id IS NOT NULL AND f.month_id IS NOT NULL AND f.product_code IS NOT NULL
GROUP BY 1, 2, 3
HAVING bad_shares > 0 OR share_sum NOT BETWEEN 0.999 AND 1.001
