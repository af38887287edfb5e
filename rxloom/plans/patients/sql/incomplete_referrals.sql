-- uses: referral_statuses
WITH records AS (
    SELECT *,
           sub_status IN ('PATIENT CONTACT', 'PHYSICIAN CONTACT', 'MISSING INFORMATION') AS waits,
           row_number() OVER (
               PARTITION BY referral_id ORDER BY status_date NULLS FIRST, status_id
           ) AS position
    FROM referral_statuses
    WHERE record_type = 'STATUS'
),
spans AS (
    SELECT opening.*,
           (SELECT if(count(*) = 0, DATE '2021-06-30', min(status_date))
            FROM records WHERE referral_id = opening.referral_id AND NOT waits) AS until
    FROM records opening
    WHERE position = 1 AND status = 'PENDING' AND waits
)
SELECT patient_id, referral_date, pharmacy,
       status_date AS incomplete_start_date,
       nullif(until, DATE '2021-06-30') AS incomplete_end_date,
       CASE WHEN until < status_date THEN 0
            WHEN until <> DATE '2021-06-30' OR until - status_date <= 90
                THEN until - status_date + 1
       END::INT AS incomplete_days
FROM spans
