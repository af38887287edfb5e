-- uses: referral_statuses
-- The outcome that the conversion model predicts.
SELECT patient_id, referral_date, pharmacy,
       (count(*) FILTER (status = 'SHIPPED' AND status_date - referral_date BETWEEN 0 AND 60) > 0)
           ::INT AS shipped
FROM referral_statuses
GROUP BY ALL
