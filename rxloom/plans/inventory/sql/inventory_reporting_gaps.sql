-- uses: usable_stock, calendar_days
WITH reports AS (
    SELECT site, inv_date AS last_report_date,
           lead(inv_date) OVER (PARTITION BY site ORDER BY inv_date) AS next_report_date
    FROM (SELECT DISTINCT site, inv_date FROM usable_stock WHERE inv_date <= DATE '2021-06-30')
)
SELECT reports.*, count(*)::INT AS silent_business_days
FROM reports
JOIN calendar_days
  ON day > last_report_date AND day < coalesce(next_report_date, DATE '2021-07-01')
WHERE is_business_day
GROUP BY ALL
HAVING count(*) >= 5
