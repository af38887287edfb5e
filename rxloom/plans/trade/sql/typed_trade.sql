-- uses: restated_history
SELECT DISTINCT ON (history_id) *,
       CASE WHEN rtrim(product_code, ' ') <> ''
            THEN right(repeat('0', 10) || replace(upper(rtrim(product_code, ' ')), '-', ''), 11)
       END AS pack,
       CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND sale_date > '0001'
            THEN try_cast(sale_date AS DATE) END AS sale_day,
       [CASE WHEN rtrim(number, ' ') = '' THEN 0
             WHEN regexp_full_match(number, ' *[+-]?[0-9]{1,12}([.][0-9]{1,4})? *')
             THEN try_cast(trim(number) AS DECIMAL(24,4)) END
        FOR number IN [qty_units, amount_current, amount_historic]] AS numbers,
       numbers[1] AS units, numbers[2] AS current, numbers[3] AS historic
FROM restated_history
