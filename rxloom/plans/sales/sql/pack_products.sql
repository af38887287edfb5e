-- uses: clean_lists
-- Each combination of matches that a code of the pack feed has.
WITH padded AS (
    SELECT *,
           if(length(code) <= width, lpad(code, width, '0'), NULL) AS padded_code,
           if(length(product_key) <= width, lpad(product_key, width, '0'), NULL) AS padded_key
    FROM clean_lists
)
SELECT m.feed_code, p.product_id, p.padded_key AS product_key, r.code AS listed_code, p.market,
       p.factor, m.factor AS equivalence_factor
FROM (SELECT DISTINCT right(repeat('0', 10) || replace(code, '-', ''), 11) AS feed_code,
             label, factor, width
      FROM padded WHERE list_name = 'pack_map') m
JOIN padded r ON r.list_name = 'pack_ref' AND length(feed_code) <= m.width
             AND r.padded_code = lpad(feed_code, m.width, '0')
JOIN (SELECT DISTINCT product_id, padded_key, market, factor FROM padded
      WHERE list_name = 'market_product' AND brand = 'MARNOVEX'
        AND (market = 'MM' OR market IS NULL)) p ON p.padded_key = r.padded_key
