-- uses: usable_stock
SELECT site, date_trunc('month', inv_date)::DATE AS report_month,
       sum(trunc(sold))::BIGINT AS bottles_sold,
       sum(trunc(received))::BIGINT AS bottles_received,
       sum(trunc(on_hand))::BIGINT AS bottles_on_hand,
       count(*) AS reports, max(inv_date) AS last_report_date
FROM usable_stock
GROUP BY ALL
