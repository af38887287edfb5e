-- The true counts that the sketches estimate.
SELECT product_id, grain,
       if(grain = 'all', NULL,
          date_trunc(if(grain = 'year', 'year', 'month'), transaction_date))::DATE AS period_start,
       count(DISTINCT entity_id) AS buyers
FROM staged_sales, (VALUES ('month'), ('year'), ('all')) AS grains(grain)
WHERE product_id IS NOT NULL AND entity_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY ALL
