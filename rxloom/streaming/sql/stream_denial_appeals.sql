-- uses: referral_statuses
SELECT d.status_id AS denial_id, a.status_id AS appeal_id, patient_id, referral_date, pharmacy,
       (a.status_date - d.status_date)::INT AS days_to_appeal
FROM referral_statuses d
JOIN referral_statuses a USING (patient_id, referral_date, pharmacy)
WHERE d.status = 'DENIED' AND a.status = 'PENDING' AND a.sub_status = 'APPEAL'
  AND days_to_appeal >= 0
  AND abs(epoch_us(a.loaded_at) - epoch_us(d.loaded_at)) <= 180 * 86400000000
