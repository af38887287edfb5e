-- uses: statuses
SELECT *
FROM statuses
WHERE patient_id IS NOT NULL AND pharmacy IS NOT NULL AND status_date IS NOT NULL
