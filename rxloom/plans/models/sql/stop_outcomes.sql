-- uses: therapy_starts
-- The outcomes that the duration model predicts.
SELECT patient_id, pharmacy, horizon_days, start_date,
       if(stop_date - start_date <= horizon_days, 1, 0) AS stopped
FROM therapy_starts, (VALUES (30), (90), (180)) AS horizons(horizon_days)
WHERE start_date BETWEEN DATE '2020-07-01' AND DATE '2020-12-31'
