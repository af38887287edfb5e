-- uses: therapy_statuses
WITH shipments AS (
    SELECT status_id, patient_id, pharmacy, status_date AS ship_date,
           (SELECT min(status_date) FROM therapy_statuses
            WHERE patient_id = s.patient_id AND pharmacy = s.pharmacy AND status = 'SHIPPED'
              AND status_date > s.status_date) AS next_ship_date,
           (SELECT min(status_date) FROM therapy_statuses
            WHERE patient_id = s.patient_id AND pharmacy = s.pharmacy AND status = 'DISCONTINUED'
              AND status_date >= s.status_date) AS next_stop_date
    FROM therapy_statuses s
    WHERE status = 'SHIPPED'
)
SELECT *,
       CASE WHEN next_stop_date < coalesce(next_ship_date, DATE 'infinity') THEN 'stopped'
            WHEN next_ship_date IS NOT NULL THEN 'refilled'
            ELSE 'open' END AS outcome,
       if(outcome = 'refilled', next_ship_date - ship_date, NULL)::INT AS refill_days
FROM shipments
