-- uses: usable_stock, statuses
WITH sales AS (
    SELECT if(site LIKE 'DIP-%', 'OPT', split_part(site, '-', 1)) AS pharmacy,
           date_trunc('month', inv_date)::DATE AS report_month,
           sum(trunc(sold))::BIGINT AS bottles_sold
    FROM usable_stock
    WHERE site LIKE '%-%'
    GROUP BY ALL
),
shipped AS (
    SELECT pharmacy, date_trunc('month', status_date)::DATE AS report_month, count(*) AS shipments
    FROM statuses
    WHERE status = 'SHIPPED' AND pharmacy IS NOT NULL AND status_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, bottles_sold / shipments AS bottles_per_shipment
FROM sales
FULL JOIN shipped USING (pharmacy, report_month)
