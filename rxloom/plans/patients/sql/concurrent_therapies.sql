-- uses: statuses, therapy_stints
WITH pairs AS (
    SELECT a.patient_id, a.pharmacy, a.stint, b.pharmacy AS other_pharmacy, b.stint AS other_stint,
           greatest(a.start_date, b.start_date) AS overlap_start,
           least(a.end_date, b.end_date, DATE '2021-06-30') AS overlap_end
    FROM therapy_stints a
    JOIN therapy_stints b
      ON a.patient_id = b.patient_id AND a.pharmacy < b.pharmacy
     AND a.start_date <= b.end_date AND b.start_date <= a.end_date
),
counted AS (
    SELECT p.*, (overlap_end - overlap_start + 1)::INT AS overlap_days,
           count(*) FILTER (status = 'DISCONTINUED') = 0 AS is_ongoing,
           count(DISTINCT status_date)
               FILTER (status = 'SHIPPED' AND s.pharmacy = p.pharmacy)::INT AS ship_days,
           count(DISTINCT status_date)
               FILTER (status = 'SHIPPED' AND s.pharmacy = other_pharmacy)::INT AS other_ship_days
    FROM pairs p
    JOIN statuses s
      ON s.patient_id = p.patient_id AND s.pharmacy IN (p.pharmacy, other_pharmacy)
     AND status_date BETWEEN overlap_start AND overlap_end
    GROUP BY ALL
)
SELECT *, ship_days > 0 AND other_ship_days > 0 AS is_double_supply FROM counted
