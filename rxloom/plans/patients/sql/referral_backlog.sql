-- uses: clean_events, month_ends
WITH states AS (
    SELECT month_end, patient_id, referral_date, if(pharmacy = 'DIP', 'OPT', pharmacy) AS merged,
           arg_max({'status': status, 'sub_status': sub_status}, (status_date, status_id)) FILTER (
               status_date <= month_end
               AND (status = 'TRANSFERRED' AND pharmacy = 'DIP' AND transfer_to = 'OPT') IS NOT TRUE
           ) AS latest,
           count(*) FILTER (status = 'SHIPPED' AND status_date <= month_end) AS shipments
    FROM clean_events JOIN month_ends ON referral_date <= month_end
    WHERE patient_id IS NOT NULL AND pharmacy IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT month_end, merged AS pharmacy, latest.status, latest.sub_status, count(*) AS referrals,
       median(month_end - referral_date) AS median_age_days,
       max(month_end - referral_date)::INT AS oldest_days,
       count(*) FILTER (month_end - referral_date > 90) AS over_90_days
FROM states
WHERE shipments = 0
  AND coalesce(latest.status, '') NOT IN ('CANCELLED', 'DENIED', 'TRANSFERRED', 'DISCONTINUED')
GROUP BY 1, 2, 3, 4
