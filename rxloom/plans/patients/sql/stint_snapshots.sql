-- uses: statuses
-- The stint table as of two days, each from the statuses that had been loaded for it.
WITH known AS (
    SELECT *, (as_of, patient_id) AS patient, (as_of, patient_id, pharmacy) AS therapy
    FROM statuses
    JOIN (VALUES (DATE '2021-05-31', TIMESTAMP '2021-06-01'),
                 (DATE '2021-06-30', TIMESTAMP 'infinity')) AS snapshots(as_of, loaded_before)
      ON loaded_at < loaded_before
    WHERE patient_id IS NOT NULL AND pharmacy IS NOT NULL
),
stops AS (FROM known WHERE status = 'DISCONTINUED'),
-- Shipments share a stint when as many stops lie strictly before them.
shipments AS (
    SELECT *,
           (SELECT count(*) FROM stops WHERE therapy = s.therapy AND status_date < s.status_date)
               AS stops_before,
           count(*) OVER (PARTITION BY therapy) AS shipment_count,
           min(status_date) OVER (PARTITION BY therapy) AS first_shipment
    FROM known s
    WHERE status = 'SHIPPED' AND status_date <= as_of
),
spans AS (
    SELECT *,
           status_date AS start_date,
           row_number() OVER (PARTITION BY therapy ORDER BY status_date)::INT AS stint,
           (SELECT min(status_date) FROM stops
            WHERE therapy = s.therapy AND status_date >= s.status_date) AS stop_date
    FROM (SELECT DISTINCT ON (therapy, stops_before) * FROM shipments ORDER BY status_date) s
)
SELECT as_of, patient_id, pharmacy, stint, start_date,
       coalesce(stop_date, as_of) AS end_date,
       (stop_date IS NULL OR NOT EXISTS (
           FROM spans WHERE patient = s.patient AND (stop_date IS NULL OR stint > s.stint)
       ))::INT AS is_latest_stint,
       (end_date - start_date + 1)::INT AS on_therapy_days,
       date_trunc('month', start_date)::DATE AS anchor_month,
       EXISTS (FROM known WHERE patient = s.patient AND is_transfer)::INT AS is_transferred,
       shipment_count,
       date_trunc('month', first_shipment)::DATE AS retention_month
FROM spans s
