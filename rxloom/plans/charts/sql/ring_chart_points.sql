WITH sales AS (
    SELECT product_id, upper(rtrim(confidence_level, ' ')) AS confidence,
           coalesce(list_position(['LOW', 'MEDIUM', 'HIGH'], confidence), 0) AS code
    FROM staged_sales
    WHERE product_id IS NOT NULL
),
bands AS (
    SELECT product_id, ['Gray', 'Red', 'Yellow', 'Green'][band + 1] AS color,
           count(*) FILTER (code < band) AS below, count(*) FILTER (code <= band) AS up_to,
           count(*) AS total
    FROM (SELECT DISTINCT product_id, code AS band FROM sales)
    JOIN sales USING (product_id)
    GROUP BY product_id, band
),
points AS (
    SELECT radius, 11 * (radius - 1) AS steps, unnest(generate_series(0, steps)) AS step
    FROM generate_series(5, 10) AS rings(radius)
)
SELECT product_id, radius::INT AS radius, step::INT AS step, 360 * step / steps AS degrees,
       round(radius * cos(2 * pi() * step / steps), 6) AS x,
       round(radius * sin(2 * pi() * step / steps), 6) AS y,
       color
FROM bands
JOIN points ON step * total BETWEEN below * steps AND up_to * steps
