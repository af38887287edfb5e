-- uses: referral_statuses
-- Each referral's wait, which the estimated quantiles are checked against.
SELECT pharmacy, date_trunc('quarter', referral_date)::DATE AS referral_quarter,
       min(status_date) - referral_date AS days
FROM referral_statuses
WHERE status = 'SHIPPED' AND status_date >= referral_date
GROUP BY patient_id, pharmacy, referral_date
