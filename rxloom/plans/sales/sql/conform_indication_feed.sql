-- uses: clean_lists, indication_products, outlet_rollup
WITH feed AS (
    SELECT upper(rtrim(COLUMNS(* EXCLUDE (units, indication_share)), ' ')), units, indication_share
    FROM indication_feed
),
outlets AS (
    SELECT DISTINCT * EXCLUDE (feed_id)
    FROM outlet_rollup
    WHERE feed_id IN (SELECT code_id FROM clean_lists
                      WHERE list_name = 'master_feed' AND contains(label, 'DDD'))
)
SELECT month_id,
       CASE WHEN regexp_full_match(month_id, '[0-9]{6}') AND month_id > '0001'
            THEN last_day(try_strptime(month_id, '%Y%m')) END AS transaction_date,
       p.product_id, p.product_key, p.code AS product_code,
       indication, indication_share, subcat, split_method,
       CASE WHEN regexp_matches(split_method, 'RX.*MATCH.*OUTLET|MATCH.*ORG', 's') THEN 'High'
            WHEN regexp_matches(split_method, 'RX.*MATCH.*AFF.*(HCP|PARENT)', 's') THEN 'Medium'
            WHEN contains(split_method, 'GEOGRAPHIC') THEN 'Low' END AS confidence_level,
       c.code_id AS channel_id, outlet_entity_id, entity_id,
       coalesce(p.factor, 1)::DECIMAL(12,4) AS unit_factor,
       m.factor AS equivalence_factor,
       round(sum(units::DECIMAL(38,4) * indication_share * coalesce(p.factor, 1)), 8) AS qty,
       round(sum(units::DECIMAL(38,4) * indication_share * coalesce(p.factor, 1)
                 * coalesce(m.factor, 1)), 4) AS dose_units
FROM feed
JOIN indication_products p ON p.code = right(repeat('0', 10) || feed.product_code, 11)
JOIN outlets ON provider_identifier = outlet_id
JOIN clean_lists c ON c.list_name = 'channel' AND c.label = 'DDD'
LEFT JOIN clean_lists m
       ON m.list_name = 'pack_map' AND right(repeat('0', 10) || m.code, 11) = p.code
GROUP BY month_id, indication, indication_share, subcat, split_method, p.code, p.product_id,
         p.product_key, p.factor, m.factor, c.code_id, outlet_entity_id, entity_id
