-- uses: feed_ids, weekly_keys, weekly_products, outlet_rollup
WITH sales AS (
    SELECT transaction_date, product_id, product_key, market, outlet_subcat_code,
           entity_id, org_type, qty::DECIMAL(38,4) * coalesce(factor, 1) AS qty
    FROM weekly_keys
    JOIN weekly_products USING (padded_key)
    JOIN outlet_rollup USING (provider_identifier)
    JOIN feed_ids USING (feed_id)
    WHERE is_wanted AND transaction_date IS NOT NULL AND feed_table = 'dbo.weekly_feed'
)
SELECT row_number() OVER () AS row_id, * FROM (FROM sales ORDER BY ALL NULLS FIRST)
