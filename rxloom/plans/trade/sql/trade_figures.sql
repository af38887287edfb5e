SELECT history_id, src_id, loaded_at, upper(rtrim(brand, ' ')) AS brand,
       CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND sale_date > '0001'
            THEN date_trunc('month', try_cast(sale_date AS DATE))::DATE END AS sale_month,
       CASE WHEN regexp_full_match(qty_units, ' *[+-]?[0-9]{1,12}([.][0-9]{1,4})? *')
            THEN try_cast(qty_units AS DECIMAL(18,4)) END AS units,
       CASE WHEN regexp_full_match(amount_current, ' *[+-]?[0-9]{1,12}([.][0-9]{1,4})? *')
            THEN try_cast(amount_current AS DECIMAL(18,4)) END AS amount
FROM trade_history
WHERE src_id IS NOT NULL
