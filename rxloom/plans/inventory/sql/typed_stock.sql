WITH parsed AS (
    SELECT *,
           [CASE WHEN rtrim(text, ' ') = '' THEN 0
                 WHEN regexp_full_match(text, ' *[+-]?[0-9]{1,12}([.][0-9]{1,4})? *')
                     THEN try_cast(text AS DECIMAL(18,4)) END
            FOR text IN [qty_sold, qty_on_hand, qty_received]] AS quantities
    FROM site_inventory
)
SELECT upper(rtrim(site, ' ')) AS site,
       CASE WHEN regexp_full_match(inv_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND inv_date > '0001'
            THEN try_cast(inv_date AS DATE) END AS inv_date,
       product_code,
       quantities[1] AS qty_sold, quantities[2] AS qty_on_hand, quantities[3] AS qty_received,
       loaded_at
FROM parsed
