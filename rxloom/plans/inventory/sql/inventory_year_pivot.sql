-- uses: usable_stock
WITH sales AS (
    SELECT year(inv_date)::INT AS report_year, site, month(inv_date) AS m, trunc(sold)::BIGINT AS n
    FROM usable_stock
)
SELECT report_year, if(grouping(site) = 1, 'Total', site) AS site,
       sum(n) FILTER (m = 1)::BIGINT AS m01, sum(n) FILTER (m = 2)::BIGINT AS m02,
       sum(n) FILTER (m = 3)::BIGINT AS m03, sum(n) FILTER (m = 4)::BIGINT AS m04,
       sum(n) FILTER (m = 5)::BIGINT AS m05, sum(n) FILTER (m = 6)::BIGINT AS m06,
       sum(n) FILTER (m = 7)::BIGINT AS m07, sum(n) FILTER (m = 8)::BIGINT AS m08,
       sum(n) FILTER (m = 9)::BIGINT AS m09, sum(n) FILTER (m = 10)::BIGINT AS m10,
       sum(n) FILTER (m = 11)::BIGINT AS m11, sum(n) FILTER (m = 12)::BIGINT AS m12
FROM sales
GROUP BY report_year, ROLLUP (sales.site)
