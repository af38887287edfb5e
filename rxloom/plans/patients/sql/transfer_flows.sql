-- uses: therapy_statuses
WITH moves AS (
    SELECT DISTINCT patient_id, status_date, pharmacy AS from_pharmacy, transfer_to AS to_pharmacy,
           EXISTS (FROM therapy_statuses
                   WHERE patient_id = t.patient_id AND pharmacy = t.transfer_to
                     AND status = 'SHIPPED' AND status_date - t.status_date BETWEEN 0 AND 60)
               AS is_shipped
    FROM therapy_statuses t
    WHERE is_transfer
)
SELECT from_pharmacy, to_pharmacy, date_trunc('month', status_date)::DATE AS transfer_month,
       count(*) AS transfers,
       count(DISTINCT patient_id) AS patients,
       count(*) FILTER (is_shipped) AS shipped_transfers
FROM moves
GROUP BY ALL
