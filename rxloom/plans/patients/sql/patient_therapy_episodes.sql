-- uses: therapy_stints
WITH days AS (
    SELECT patient_id, pharmacy, stint, start_date + unnest(range(on_therapy_days))::INT AS day
    FROM therapy_stints
),
runs AS (
    SELECT *, day - dense_rank() OVER (PARTITION BY patient_id ORDER BY day)::INT AS run FROM days
)
SELECT patient_id,
       row_number() OVER (PARTITION BY patient_id ORDER BY run)::INT AS episode,
       min(day) AS start_date,
       max(day) AS end_date,
       count(DISTINCT day)::INT AS on_therapy_days,
       count(DISTINCT (pharmacy, stint))::INT AS stints,
       count(DISTINCT pharmacy)::INT AS pharmacies
FROM runs
GROUP BY patient_id, run
