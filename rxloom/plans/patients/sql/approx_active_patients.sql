-- uses: therapy_statuses, census_dates
SELECT pharmacy, census_date,
       count(DISTINCT patient_id) FILTER (census_date - status_date BETWEEN 0 AND 89)
           AS active_patients
FROM therapy_statuses, census_dates
WHERE status = 'SHIPPED'
GROUP BY ALL
