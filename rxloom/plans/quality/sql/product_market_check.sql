-- uses: clean_lists, tagged_sales
WITH listings AS (
    SELECT DISTINCT product_id, nullif(market, '') AS market
    FROM clean_lists
    WHERE list_name = 'market_product'
)
SELECT product_id, market, count(*) AS row_count, coalesce(sum(qty), 0) AS qty,
       (SELECT count(*)::INT FROM listings WHERE product_id = s.product_id) AS listed_markets,
       EXISTS (FROM listings WHERE product_id = s.product_id
                               AND market IS NOT DISTINCT FROM s.market) AS is_listed
FROM tagged_sales s
GROUP BY product_id, market
