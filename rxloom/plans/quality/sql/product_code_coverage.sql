WITH spelled AS (
    SELECT 'pack_feed' AS source_table, product_code AS raw FROM pack_feed
    UNION ALL SELECT 'indication_feed', product_code FROM indication_feed
    UNION ALL SELECT 'staged_sales', product_code FROM staged_sales
    UNION ALL SELECT 'trade_history', product_code FROM trade_history
    UNION ALL SELECT 'site_inventory', product_code FROM site_inventory
    UNION ALL SELECT list_name, code FROM lookups WHERE list_name = 'pack_map'
),
codes AS (
    SELECT *, right(repeat('0', 10) || replace(nullif(upper(rtrim(raw, ' ')), ''), '-', ''), 11)
                  AS product_code
    FROM spelled
)
SELECT source_table, product_code, count(*) AS row_count, count(DISTINCT raw) AS spellings,
       EXISTS (FROM codes WHERE source_table = 'pack_map' AND product_code = c.product_code)
           AS is_mapped
FROM codes c
WHERE source_table <> 'pack_map'
GROUP BY source_table, product_code
