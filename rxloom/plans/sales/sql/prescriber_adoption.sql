WITH active AS (
    SELECT product_id, entity_id, date_trunc('quarter', transaction_date)::DATE AS sale_quarter,
           sum(qty) AS qty, count(*) FILTER (is_new_patient = 1) AS new_patients,
           count(*) FILTER (is_new_fill = 1) AS new_fills
    FROM staged_sales
    WHERE entity_type = 1 AND is_excluded = 0 AND qty > 0 AND transaction_date <= DATE '2021-06-30'
      AND entity_id IS NOT NULL AND product_id IS NOT NULL
      AND entity_id NOT IN (SELECT entity_id FROM entity_master
                            WHERE upper(rtrim(is_restricted, ' ')) = 'Y')
    GROUP BY ALL
),
shifted AS (
    SELECT product_id, entity_id, (sale_quarter + INTERVAL 3 MONTH)::DATE AS sale_quarter,
           qty AS previous_qty
    FROM active
),
staged AS (
    SELECT *,
           CASE WHEN qty IS NULL THEN 'lapsed'
                WHEN previous_qty IS NOT NULL THEN 'continuing'
                WHEN sale_quarter = min(sale_quarter) OVER (PARTITION BY product_id, entity_id)
                    THEN 'new'
                ELSE 'returning' END AS stage
    FROM active FULL JOIN shifted USING (product_id, entity_id, sale_quarter)
)
SELECT product_id, sale_quarter, stage, count(*) AS prescribers, coalesce(sum(qty), 0) AS qty,
       coalesce(sum(previous_qty), 0) AS previous_qty,
       coalesce(sum(new_patients), 0)::BIGINT AS new_patients,
       coalesce(sum(new_fills), 0)::BIGINT AS new_fills
FROM staged
WHERE sale_quarter <= DATE '2021-06-30'
GROUP BY ALL
