-- uses: therapy_starts
WITH durations AS (
    SELECT pharmacy,
           (least(stop_date, DATE '2021-06-30') - start_date + 1)::INT AS days,
           coalesce(stop_date <= DATE '2021-06-30', false) AS has_stopped
    FROM therapy_starts
    WHERE start_date <= DATE '2021-06-30'
),
steps AS (
    SELECT pharmacy, duration_days,
           count(*) FILTER (days >= duration_days) AS at_risk,
           count(*) FILTER (days = duration_days AND has_stopped) AS stopped,
           count(*) FILTER (days = duration_days AND NOT has_stopped) AS censored
    FROM (SELECT DISTINCT pharmacy, days AS duration_days FROM durations)
    JOIN durations USING (pharmacy)
    GROUP BY pharmacy, duration_days
)
SELECT *,
       (SELECT product(1 - stopped / at_risk) FROM steps
        WHERE pharmacy = s.pharmacy AND duration_days <= s.duration_days) AS still_on_therapy
FROM steps s
