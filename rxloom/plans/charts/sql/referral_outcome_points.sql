-- uses: referral_outcome_bands
WITH points AS (
    SELECT radius, 11 * (radius - 1) AS steps, unnest(generate_series(0, steps)) AS step
    FROM generate_series(5, 10) AS rings(radius)
)
SELECT pharmacy, radius::INT AS radius, step::INT AS step, 360 * step / steps AS degrees,
       round(radius * cos(2 * pi() * step / steps), 6) AS x,
       round(radius * sin(2 * pi() * step / steps), 6) AS y,
       color
FROM referral_outcome_bands
JOIN points ON 360 * step / steps BETWEEN start_degrees AND end_degrees
