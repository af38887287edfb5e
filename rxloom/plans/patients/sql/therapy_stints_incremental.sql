-- uses: stint_snapshots, therapy_stints
WITH stored AS (SELECT * EXCLUDE (as_of) FROM stint_snapshots WHERE as_of = DATE '2021-05-31')
SELECT patient_id, pharmacy, stint,
       if(stored.start_date IS NULL, 'insert', 'update') AS change_type,
       stored.start_date AS old_start_date, stored.end_date AS old_end_date,
       changed.start_date AS new_start_date, changed.end_date AS new_end_date
FROM (FROM therapy_stints EXCEPT FROM stored) changed
LEFT JOIN stored USING (patient_id, pharmacy, stint)
