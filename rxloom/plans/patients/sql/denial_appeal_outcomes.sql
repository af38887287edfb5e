-- uses: referral_statuses
WITH denied AS (
    SELECT referral_id, patient_id, referral_date, pharmacy,
           min(status_date) AS denied_date, count(DISTINCT status_date)::INT AS denial_days
    FROM referral_statuses
    WHERE status = 'DENIED' AND status_date IS NOT NULL
    GROUP BY ALL
),
appealed AS (
    SELECT *, (SELECT min(status_date) FROM referral_statuses
               WHERE referral_id = r.referral_id AND status = 'PENDING' AND sub_status = 'APPEAL'
                 AND status_date >= r.denied_date) AS appeal_date
    FROM denied r
),
approved AS (
    SELECT *, (SELECT min(status_date) FROM referral_statuses
               WHERE referral_id = r.referral_id AND status = 'APPROVED'
                 AND status_date >= r.appeal_date) AS approval_date
    FROM appealed r
)
SELECT * EXCLUDE (referral_id),
       (SELECT min(status_date) FROM referral_statuses
        WHERE referral_id = r.referral_id AND status = 'SHIPPED'
          AND status_date >= r.approval_date) AS ship_date
FROM approved r
