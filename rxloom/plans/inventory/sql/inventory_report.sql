-- uses: typed_stock
-- Values are carried in whole millionths, because DuckDB divides decimals as doubles.
WITH days AS (
    SELECT site, date_trunc('month', inv_date)::DATE AS report_month,
           sum(trunc(qty_received)::BIGINT) AS received,
           sum(trunc(qty_sold)::BIGINT) AS sold,
           sum(trunc(qty_on_hand)::BIGINT) AS on_hand,
           sum(round(qty_on_hand)::BIGINT) AS a,
           nullif(sum(round(qty_sold)::BIGINT), 0) AS b,
           sign(a * b) * ((8800000 * abs(a) + abs(b)) // (2 * abs(b))) AS weeks
    FROM typed_stock
    GROUP BY site, inv_date
),
shown AS (
    FROM days
    WHERE site IS NULL
       OR NOT regexp_full_match(site, '[+-]?[$]?[0-9,]*[.]?[0-9]+(E[+-]?[0-9]+)?')
),
true_ratios AS (
    SELECT report_month, sum(on_hand) AS x, nullif(sum(sold), 0) AS y,
           sign(x * y) * ((8800000 * abs(x) + abs(y)) // (2 * abs(y))) AS ratio
    FROM shown
    WHERE site IS NOT NULL
    GROUP BY report_month
),
sums AS (
    SELECT site, report_month, sum(received) AS received, sum(sold) AS sold,
           sum(on_hand) AS on_hand, sum(weeks) AS weeks
    FROM (FROM shown UNION ALL SELECT * REPLACE ('Total' AS site) FROM days)
    GROUP BY ALL
),
cells AS (
    FROM (SELECT DISTINCT site FROM sums),
         (VALUES ('Bottles Received'), ('Week On Hand'), ('Bottles Sold'), ('Bottles On Hand'),
                 ('Total Week On Hand')) AS concepts(concept),
         (SELECT DISTINCT report_month FROM days WHERE year(report_month) IN (2020, 2021))
)
SELECT cells.*,
       (CASE concept WHEN 'Bottles Received' THEN received * 1000000
                     WHEN 'Bottles Sold' THEN sold * 1000000
                     WHEN 'Bottles On Hand' THEN on_hand * 1000000
                     WHEN 'Week On Hand' THEN weeks
                     ELSE if(cells.site = 'Total', ratio, weeks)
        END::DECIMAL(30,0) * 0.000001)::DECIMAL(38,6) AS value
FROM cells
LEFT JOIN sums
       ON sums.site IS NOT DISTINCT FROM cells.site AND sums.report_month = cells.report_month
LEFT JOIN true_ratios ON true_ratios.report_month = cells.report_month
