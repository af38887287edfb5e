-- uses: usable_stock
-- The sites that get a forecast, with the naive forecast and the outcome.
SELECT site,
       sum(sold) FILTER (inv_date BETWEEN DATE '2021-05-06' AND DATE '2021-06-02') AS last_sold,
       coalesce(sum(sold) FILTER (inv_date BETWEEN DATE '2021-06-03' AND DATE '2021-06-30'), 0)
           AS actual_sold
FROM usable_stock
GROUP BY site
HAVING last_sold IS NOT NULL
