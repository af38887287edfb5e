-- uses: clean_events
WITH checked AS (
    SELECT status_id,
           patient_id IS NULL AS no_patient,
           pharmacy IS NULL AS no_pharmacy,
           pharmacy IS NOT NULL AND NOT EXISTS (
               FROM lookups WHERE list_name = 'pharmacy' AND upper(rtrim(code, ' ')) = pharmacy
           ) AS unknown_pharmacy,
           referral_date IS NULL AS no_referral_date,
           status_date IS NULL AS no_status_date,
           status_date < referral_date AS before_referral,
           status_date > DATE '2021-06-30' AS after_as_of,
           coalesce(status, '') NOT IN ('PENDING', 'APPROVED', 'DENIED', 'CANCELLED', 'TRANSFERRED',
                                        'SHIPPED', 'DISCONTINUED') AS unknown_status,
           status_id > min(status_id) OVER (
               PARTITION BY patient_id, pharmacy, referral_date, status_date, status, sub_status,
                            record_type, transfer_to
           ) AS resent
    FROM clean_events
)
SELECT status_id, rule_name
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (status_id)) INTO NAME rule_name VALUE is_broken)
WHERE is_broken
