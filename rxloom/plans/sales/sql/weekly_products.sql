-- uses: clean_lists
SELECT lpad(product_key, width, '0') AS padded_key, product_id, product_key, market, factor
FROM clean_lists
WHERE list_name = 'market_product' AND (market = 'OC' OR market IS NULL)
