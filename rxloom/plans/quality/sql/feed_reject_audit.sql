-- uses: feed_ids, pack_products, indication_products, weekly_keys, weekly_products
WITH rosters AS (
    SELECT upper(rtrim(provider_identifier, ' ')) AS outlet, feed_id FROM outlet_xref
),
checked AS (
    SELECT 'pack_feed' AS feed_table, pack_units AS units,
           CASE WHEN coalesce(rtrim(time_period, ' '), '') = '' THEN 'no_date'
                WHEN NOT EXISTS (FROM clean_lists WHERE list_name = 'subcategory'
                                 AND code = upper(rtrim(f.subcategory, ' ')))
                    THEN 'unknown_subcategory'
                WHEN NOT EXISTS (FROM pack_products
                                 WHERE feed_code = upper(rtrim(f.product_code, ' ')))
                    THEN 'no_product'
                WHEN NOT EXISTS (FROM rosters JOIN feed_ids i USING (feed_id)
                                 WHERE i.feed_table = 'dbo.pack_feed'
                                   AND outlet = upper(rtrim(f.account_id, ' ')))
                    THEN 'unknown_outlet'
                ELSE 'loaded' END AS outcome
    FROM pack_feed f
    UNION ALL
    SELECT 'indication_feed', units,
           CASE WHEN NOT EXISTS (FROM indication_products WHERE code
                                 = right(repeat('0', 10) || upper(rtrim(f.product_code, ' ')), 11))
                    THEN 'no_product'
                WHEN NOT EXISTS (FROM rosters JOIN clean_lists ON code_id = feed_id
                                 WHERE list_name = 'master_feed' AND contains(label, 'DDD')
                                   AND outlet = upper(rtrim(f.outlet_id, ' ')))
                    THEN 'unknown_outlet'
                WHEN NOT EXISTS (FROM clean_lists WHERE list_name = 'channel' AND label = 'DDD')
                    THEN 'no_channel'
                ELSE 'loaded' END
    FROM indication_feed f
    UNION ALL
    SELECT 'weekly_feed', qty,
           CASE WHEN is_wanted IS NOT TRUE THEN 'other_feed'
                WHEN transaction_date IS NULL THEN 'no_date'
                WHEN NOT EXISTS (FROM weekly_products WHERE padded_key = f.padded_key)
                    THEN 'no_product'
                WHEN NOT EXISTS (FROM rosters JOIN feed_ids i USING (feed_id)
                                 WHERE i.feed_table = 'dbo.weekly_feed'
                                   AND outlet = f.provider_identifier)
                    THEN 'unknown_outlet'
                ELSE 'loaded' END
    FROM weekly_keys f
)
SELECT feed_table, outcome, count(*) AS row_count, coalesce(sum(units), 0) AS raw_units
FROM checked
GROUP BY ALL
