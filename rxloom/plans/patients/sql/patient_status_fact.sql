-- uses: statuses, therapy_stints
WITH stints AS (
    SELECT *, NOT EXISTS (
               FROM statuses
               WHERE patient_id = t.patient_id AND pharmacy = t.pharmacy
                 AND status = 'DISCONTINUED' AND status_date >= t.start_date
           ) AS is_open
    FROM therapy_stints t
)
SELECT status_id, s.patient_id, s.pharmacy,
       s.patient_id || '_' || strftime(referral_date, '%Y%m%d') || '_' || s.pharmacy AS referral_id,
       status, status_date, t.pharmacy AS stint_pharmacy, stint, is_open,
       (status_date - start_date + 1)::INT AS therapy_day
FROM statuses s
LEFT JOIN stints t
       ON t.patient_id = s.patient_id AND status_date >= start_date
      AND (is_open OR status_date <= end_date)
