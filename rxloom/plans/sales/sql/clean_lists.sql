-- The lookups with cleaned text, and the width that product keys are filled to.
SELECT * REPLACE (
           upper(rtrim(code, ' ')) AS code,
           upper(rtrim(label, ' ')) AS label,
           upper(rtrim(product_key, ' ')) AS product_key,
           upper(rtrim(brand, ' ')) AS brand,
           upper(rtrim(market, ' ')) AS market,
           upper(rtrim(flag, ' ')) AS flag
       ),
       (SELECT max(length(rtrim(product_key, ' ')))::INT FROM lookups
        WHERE list_name = 'market_product') AS width
FROM lookups
