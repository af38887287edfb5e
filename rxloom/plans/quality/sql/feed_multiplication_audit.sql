-- uses: feed_ids, pack_products, indication_products, weekly_keys, weekly_products, outlet_rollup
WITH counted AS (
    SELECT 'pack_feed' AS feed_table, pack_units AS units,
           (SELECT count(*) FROM clean_lists
            WHERE list_name = 'subcategory' AND code = upper(rtrim(f.subcategory, ' ')))
           * (SELECT count(*) FROM pack_products
              WHERE feed_code = upper(rtrim(f.product_code, ' ')))
           * (SELECT count(*) FROM outlet_rollup JOIN feed_ids i USING (feed_id)
              WHERE i.feed_table = 'dbo.pack_feed'
                AND provider_identifier = upper(rtrim(f.account_id, ' '))) AS times
    FROM pack_feed f
    WHERE rtrim(time_period, ' ') <> ''
    UNION ALL
    SELECT 'indication_feed', units,
           (SELECT count(*) FROM clean_lists WHERE list_name = 'channel' AND label = 'DDD')
           * (SELECT count(*) FROM indication_products p
              LEFT JOIN clean_lists m
                     ON m.list_name = 'pack_map' AND right(repeat('0', 10) || m.code, 11) = p.code
              WHERE p.code = right(repeat('0', 10) || upper(rtrim(f.product_code, ' ')), 11))
           * (SELECT count(DISTINCT (outlet_entity_id, edge_parent_id))
              FROM outlet_rollup JOIN clean_lists ON code_id = feed_id
              WHERE list_name = 'master_feed' AND contains(label, 'DDD')
                AND provider_identifier = upper(rtrim(f.outlet_id, ' ')))
    FROM indication_feed f
    UNION ALL
    SELECT 'weekly_feed', qty,
           (SELECT count(*) FROM weekly_products WHERE padded_key = f.padded_key)
           * (SELECT count(*) FROM outlet_rollup JOIN feed_ids i USING (feed_id)
              WHERE i.feed_table = 'dbo.weekly_feed'
                AND provider_identifier = f.provider_identifier)
    FROM weekly_keys f
    WHERE is_wanted AND transaction_date IS NOT NULL
)
SELECT feed_table, times, count(*) AS row_count, coalesce(sum(units), 0) AS raw_units,
       coalesce(sum(units * times) - sum(units), 0) AS surplus_units
FROM counted
WHERE times > 0
GROUP BY feed_table, times
