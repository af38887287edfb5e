-- uses: conform_indication_feed
WITH mix AS (
    SELECT product_id, date_trunc('quarter', transaction_date)::DATE AS sale_quarter, indication,
           coalesce(sum(dose_units), 0) AS dose_units,
           coalesce(sum(dose_units) FILTER (confidence_level = 'High'), 0) AS high_confidence_units,
           count(DISTINCT entity_id) AS organizations
    FROM conform_indication_feed
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       dose_units::DOUBLE
           / nullif(sum(dose_units) OVER (PARTITION BY product_id, sale_quarter), 0)::DOUBLE
           AS share
FROM mix
