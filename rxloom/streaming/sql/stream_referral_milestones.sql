-- uses: referral_statuses
SELECT patient_id, referral_date, pharmacy,
       min(status_date) FILTER (status = 'APPROVED') AS first_approval_date,
       min(status_date) FILTER (status = 'DENIED') AS first_denied_date,
       min(status_date) FILTER (status = 'SHIPPED') AS first_ship_date,
       min(status_date) FILTER (status = 'DISCONTINUED') AS first_discontinued_date,
       last(status ORDER BY status_date, status_id) AS latest_status,
       max(status_date) AS latest_status_date,
       count(*) AS status_rows
FROM referral_statuses
WHERE status_date IS NOT NULL
GROUP BY ALL
