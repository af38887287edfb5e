-- uses: conform_pack_feed, conform_indication_feed, conform_weekly_feed
WITH periods AS (
    SELECT source_table, entity_id, product_id, transaction_date AS period_end,
           count(*) AS feed_rows, coalesce(sum(qty), 0) AS feed_qty
    FROM (
        SELECT 'pack_feed' AS source_table, * FROM conform_pack_feed
        UNION ALL BY NAME SELECT 'indication_feed' AS source_table, * FROM conform_indication_feed
        UNION ALL BY NAME SELECT 'weekly_feed' AS source_table, * FROM conform_weekly_feed
    )
    GROUP BY ALL
)
SELECT row_id, feed_id, entity_id, product_id, transaction_date, qty, source_table,
       if(source_table = 'indication_feed', date_trunc('month', period_end)::DATE, period_end - 6)
           AS period_start,
       period_end, feed_rows, feed_qty
FROM staged_sales JOIN periods USING (entity_id, product_id)
WHERE transaction_date BETWEEN period_start AND period_end
