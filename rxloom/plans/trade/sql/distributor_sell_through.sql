-- uses: restated_history
WITH as_text AS (
    SELECT DISTINCT ON (history_id) 'distributor' AS reporter, product_code, sale_date AS day,
           qty_units AS units
    FROM restated_history
    UNION ALL SELECT 'pharmacy', product_code, inv_date, qty_received FROM site_inventory
),
reports AS (
    SELECT reporter, product_code, day,
           if(regexp_full_match(units, ' *[+-]?[0-9]{1,12}([.][0-9]{1,4})? *'),
              try_cast(trim(units) AS DECIMAL(38,8)), NULL) AS units
    FROM as_text
    UNION ALL
    SELECT 'outlet', product_code,
           rtrim(time_period, ' ')[5:] || '-' || time_period[1:2] || '-' || time_period[3:4],
           pack_units
    FROM pack_feed
    UNION ALL
    SELECT 'outlet', product_code, month_id[1:4] || '-' || rtrim(month_id, ' ')[5:] || '-01',
           units::DECIMAL(24,4) * indication_share
    FROM indication_feed
),
months AS (
    SELECT right(repeat('0', 10) || replace(upper(rtrim(product_code, ' ')), '-', ''), 11)
               AS product_code,
           date_trunc('month', try_cast(day AS DATE))::DATE AS sale_month,
           coalesce(sum(units) FILTER (reporter = 'distributor'), 0) AS distributor_units,
           coalesce(sum(units) FILTER (reporter = 'pharmacy'), 0) AS pharmacy_units,
           coalesce(sum(units) FILTER (reporter = 'outlet'), 0) AS outlet_units
    FROM reports
    WHERE rtrim(product_code, ' ') <> '' AND regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND day > '0001' AND try_cast(day AS DATE) IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, distributor_units - pharmacy_units - outlet_units AS gap_units,
       sum(gap_units) OVER (PARTITION BY product_code ORDER BY sale_month) AS gap_to_date,
       if(distributor_units > 0, (pharmacy_units + outlet_units)::DOUBLE / distributor_units::DOUBLE,
          NULL) AS capture_rate
FROM months
