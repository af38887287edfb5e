-- uses: stockout_spells, inventory_reporting_gaps
WITH silent_days AS (
    SELECT site, last_report_date,
           unnest(range(last_report_date + 1, coalesce(next_report_date, DATE '2021-07-01'),
                        INTERVAL 1 DAY))::DATE AS day
    FROM inventory_reporting_gaps
)
SELECT s.site, product_code, start_date, restocked_date, days_out,
       count(DISTINCT last_report_date)::INT AS gaps,
       count(*) FILTER (day < start_date + days_out)::INT AS unreported_days,
       days_out - unreported_days AS reported_days
FROM stockout_spells s
LEFT JOIN silent_days d
       ON d.site = s.site AND day >= start_date
      AND day < coalesce(restocked_date, DATE '2021-07-01')
GROUP BY s.site, product_code, start_date, restocked_date, days_out
