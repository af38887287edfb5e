-- uses: therapy_stints, statuses
WITH RECURSIVE observed AS (
    SELECT patient_id, pharmacy, stint, start_date, least(end_date, DATE '2021-06-30') AS last_date
    FROM therapy_stints
),
fills AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id, pharmacy, stint ORDER BY day) AS fill
    FROM (
        SELECT DISTINCT o.*, status_date AS day
        FROM observed o JOIN statuses USING (patient_id, pharmacy)
        WHERE status = 'SHIPPED' AND status_date BETWEEN start_date AND last_date
    )
),
supplies AS (
    SELECT *, day AS supply_start, 0::BIGINT AS gap_before FROM fills WHERE fill = 1
    UNION ALL
    SELECT f.*, greatest(f.day, supply_start + 30), greatest(f.day - (supply_start + 30), 0)
    FROM supplies s JOIN fills f USING (patient_id, pharmacy, stint)
    WHERE f.fill = s.fill + 1
)
SELECT patient_id, pharmacy, stint, start_date,
       (last_date - start_date + 1)::INT AS observed_days, count(*)::INT AS fills,
       sum(least(greatest(last_date - supply_start + 1, 0), 30))::INT AS covered_days,
       greatest(max(gap_before), last_date - (max(supply_start) + 29))::INT AS longest_gap_days,
       covered_days / observed_days AS covered_share
FROM supplies
GROUP BY patient_id, pharmacy, stint, start_date, last_date
