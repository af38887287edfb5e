WITH ids AS (
    UNPIVOT staged_sales ON product_id, feed_id, measure_id, channel_id, program_id, entity_id
    INTO NAME column_name VALUE missing_id
),
known AS (
    SELECT 'entity_id' AS column_name, entity_id AS missing_id FROM entity_master
    UNION ALL
    SELECT 'product_id', product_id FROM lookups WHERE list_name = 'product'
    UNION ALL
    SELECT replace(list_name, 'import_', '') || '_id', code_id FROM lookups
    WHERE list_name IN ('import_feed', 'measure', 'channel', 'program')
)
SELECT column_name, missing_id, count(*) AS row_count, coalesce(sum(qty), 0) AS qty,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM ids
ANTI JOIN known USING (column_name, missing_id)
GROUP BY ALL
