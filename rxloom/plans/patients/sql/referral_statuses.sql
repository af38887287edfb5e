-- uses: statuses
SELECT *, patient_id || '_' || strftime(referral_date, '%Y%m%d') || '_' || pharmacy AS referral_id
FROM statuses
WHERE patient_id IS NOT NULL AND referral_date IS NOT NULL AND pharmacy IS NOT NULL
