-- uses: clean_lists, feed_ids, pack_products, outlet_rollup
WITH feed AS (
    SELECT upper(rtrim(COLUMNS(* EXCLUDE (pack_units)), ' ')), pack_units FROM pack_feed
),
sales AS (
    SELECT time_period,
           CASE WHEN regexp_full_match(time_period, '[0-9]{8}') AND NOT suffix(time_period, '0000')
                THEN try_strptime(time_period, '%m%d%Y')::DATE END AS transaction_date,
           p.product_id, p.product_key, listed_code AS product_code, p.market, subcategory_code,
           entity_id, org_type,
           coalesce(p.factor, 1)::DECIMAL(12,4) AS unit_factor, equivalence_factor,
           sum(pack_units::DECIMAL(24,4) * coalesce(p.factor, 1)) AS qty
    FROM feed
    JOIN clean_lists s ON s.list_name = 'subcategory' AND s.code = subcategory
    JOIN pack_products p ON feed_code = feed.product_code
    JOIN outlet_rollup o ON provider_identifier = account_id
    JOIN feed_ids f ON f.feed_id = o.feed_id AND feed_table = 'dbo.pack_feed'
    WHERE time_period <> ''
    GROUP BY time_period, subcategory_code, p.product_id, p.product_key, p.market, p.factor,
             listed_code, equivalence_factor, entity_id, org_type
)
SELECT row_number() OVER () AS row_id, * FROM (FROM sales ORDER BY ALL NULLS FIRST)
