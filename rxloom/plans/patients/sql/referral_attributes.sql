-- uses: statuses, referral_statuses, incomplete_referrals
WITH referrals AS (
    SELECT DISTINCT referral_id, patient_id, pharmacy, referral_date FROM referral_statuses
    UNION ALL
    SELECT NULL, NULL, pharmacy, min(referral_date)
    FROM statuses
    WHERE referral_date IS NOT NULL AND (patient_id IS NULL OR pharmacy IS NULL)
    GROUP BY pharmacy
),
events AS (
    SELECT referral_id, status AS milestone, status_date
    FROM referral_statuses
    WHERE status <> 'TRANSFERRED' OR is_transfer
    UNION ALL
    SELECT referral_id, 'appealed', status_date
    FROM referral_statuses appeal
    WHERE status = 'PENDING' AND sub_status = 'APPEAL' AND EXISTS (
        FROM referral_statuses
        WHERE referral_id = appeal.referral_id AND status = 'DENIED'
          AND status_date <= appeal.status_date
    )
),
reached AS (
    SELECT referral_id, list(milestone) AS seen, map(list(milestone), list(day)) AS day
    FROM (SELECT referral_id, milestone, min(status_date) AS day FROM events GROUP BY ALL)
    GROUP BY referral_id
)
SELECT referral_id,
       r.pharmacy,
       coalesce((SELECT min(label) FROM lookups
                 WHERE list_name = 'pharmacy' AND upper(rtrim(code, ' ')) = r.pharmacy),
                'Other') AS pharmacy_name,
       r.referral_date,
       date_trunc('month', r.referral_date)::DATE AS anchor_month,
       if('SHIPPED' IN seen, 1, 0) AS is_shipped,
       day['SHIPPED'] AS first_ship_date,
       date_trunc('month', day['SHIPPED'])::DATE AS ship_month,
       if('APPROVED' IN seen, 1, 0) AS is_approved,
       day['APPROVED'] AS first_approval_date,
       if('CANCELLED' IN seen, 1, 0) AS is_cancelled,
       day['CANCELLED'] AS first_cancelled_date,
       date_trunc('month', day['CANCELLED'])::DATE AS cancellation_month,
       if('TRANSFERRED' IN seen, 1, 0) AS is_transferred,
       day['TRANSFERRED'] AS first_transfer_date,
       if('DENIED' IN seen, 1, 0) AS is_denied,
       day['DENIED'] AS first_denied_date,
       date_trunc('month', day['DENIED'])::DATE AS denial_month,
       if('appealed' IN seen, 1, 0) AS is_appealed,
       day['appealed'] AS first_appeal_date,
       if('PENDING' IN seen, 1, 0) AS is_pending,
       day['PENDING'] AS first_pending_date,
       if(i.patient_id IS NULL, 0, 1) AS is_incomplete,
       incomplete_start_date,
       incomplete_end_date,
       incomplete_days,
       if('DISCONTINUED' IN seen, 1, 0) AS is_discontinued,
       day['DISCONTINUED'] AS first_discontinued_date,
       date_trunc('month', day['DISCONTINUED'])::DATE AS discontinued_month
FROM referrals r
LEFT JOIN reached USING (referral_id)
LEFT JOIN incomplete_referrals i
       ON (i.patient_id, i.referral_date, i.pharmacy) = (r.patient_id, r.referral_date, r.pharmacy)
