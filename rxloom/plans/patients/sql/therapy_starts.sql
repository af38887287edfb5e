-- uses: therapy_statuses
-- Each therapy's first shipment, and the first discontinuation on or after it.
SELECT *,
       (SELECT min(status_date) FROM therapy_statuses
        WHERE patient_id = s.patient_id AND pharmacy = s.pharmacy AND status = 'DISCONTINUED'
          AND status_date >= s.start_date) AS stop_date
FROM (
    SELECT patient_id, pharmacy, min(status_date) AS start_date
    FROM therapy_statuses
    WHERE status = 'SHIPPED'
    GROUP BY ALL
) s
