-- uses: usable_stock
WITH days AS (
    SELECT *,
           (SELECT sum(sold) FROM usable_stock
            WHERE site = d.site AND inv_date BETWEEN d.inv_date - 27 AND d.inv_date) AS sold_28_days
    FROM (SELECT site, inv_date, sum(on_hand) AS on_hand FROM usable_stock GROUP BY ALL) d
)
SELECT *, if(sold_28_days > 0, 4 * on_hand::DOUBLE / sold_28_days::DOUBLE, NULL) AS weeks_on_hand
FROM days
