-- uses: typed_stock, inventory_report
SELECT site, date_trunc('month', inv_date)::DATE AS report_month,
       sum(trunc(qty_received))::BIGINT AS bottles_received,
       sum(trunc(qty_sold))::BIGINT AS bottles_sold,
       sum(trunc(qty_on_hand))::BIGINT AS bottles_on_hand
FROM typed_stock s
WHERE year(inv_date) IN (2020, 2021)
  AND NOT EXISTS (FROM inventory_report WHERE site IS NOT DISTINCT FROM s.site)
GROUP BY ALL
