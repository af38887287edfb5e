-- uses: referral_statuses
WITH kept AS (
    SELECT *
    FROM referral_statuses
    WHERE status_date IS NOT NULL AND status <> ''
    QUALIFY status IS DISTINCT FROM
        lag(status) OVER (PARTITION BY referral_id ORDER BY status_date, status_id)
),
steps AS (
    SELECT pharmacy, status AS from_status,
           lead(status) OVER in_order AS to_status,
           lead(status_date) OVER in_order - status_date AS days
    FROM kept
    WINDOW in_order AS (PARTITION BY referral_id ORDER BY status_date, status_id)
)
SELECT pharmacy, from_status, to_status,
       count(*) AS moves, avg(days) AS mean_days, max(days)::INT AS max_days,
       count(*) / sum(count(*)) OVER (PARTITION BY pharmacy, from_status) AS share
FROM steps
WHERE to_status IS NOT NULL
GROUP BY pharmacy, from_status, to_status
