-- uses: therapy_statuses
WITH members AS (
    SELECT pharmacy, date_trunc('month', min(status_date))::DATE AS retention_month, count(*) AS n
    FROM therapy_statuses
    WHERE status = 'SHIPPED' AND status_date <= DATE '2021-06-30'
    GROUP BY patient_id, pharmacy
)
SELECT pharmacy, retention_month, shipment_count,
       count(*) FILTER (n = shipment_count) AS patients,
       count(*) FILTER (n >= shipment_count) AS retained_patients,
       count(*) AS cohort_patients,
       retained_patients / cohort_patients AS retention_rate
FROM (SELECT DISTINCT pharmacy, retention_month, n AS shipment_count FROM members)
JOIN members USING (pharmacy, retention_month)
GROUP BY pharmacy, retention_month, shipment_count
