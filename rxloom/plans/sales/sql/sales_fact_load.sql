-- uses: tagged_sales, conform_pack_feed, conform_indication_feed, scored_weekly_sales
-- uses: feed_ids, public_feed_names
WITH feed_sales AS (
    SELECT *, 'pack_feed' AS feed_table, 3 AS channel_id, 1 AS is_excluded FROM conform_pack_feed
    UNION ALL BY NAME
    SELECT *, 'indication_feed' AS feed_table, 'EC' AS market, 1 AS is_excluded
    FROM conform_indication_feed
    UNION ALL BY NAME
    SELECT *, 'weekly_feed' AS feed_table, 3 AS channel_id FROM scored_weekly_sales
),
sales AS (
    SELECT *, '-1' AS source_transaction_id, 1 AS measure_id, 2 AS entity_type,
           0 AS is_new_patient, 0 AS is_new_fill
    FROM feed_sales
    JOIN feed_ids USING (feed_table)
    UNION ALL BY NAME
    FROM tagged_sales
)
SELECT row_id,
       if(regexp_matches(f.label, 'BIO.DISP.', 'is'), NULL, source_transaction_id)
           AS source_transaction_id,
       feed_id, coalesce(public_name, f.label) AS feed_name,
       p.product_id, p.label AS product_name, m.code_id AS measure_id, m.label AS measure_name,
       transaction_date, qty, is_new_patient, is_new_fill,
       if(s.entity_type = 1, s.entity_id, NULL) AS prescriber_id, NULL::BIGINT AS outlet_id,
       org.entity_id AS organization_id, org.parent_id, org.grandparent_id, s.entity_id, payer_id,
       e.is_restricted, is_excluded, c.code_id AS channel_id, c.label AS channel_name,
       program_id, g.label AS program_code, s.market, e.customer_id, s.product_key, product_code,
       unit_factor, indication, equivalence_factor, dose_units, confidence_level, split_method
FROM sales s
LEFT JOIN public_feed_names USING (feed_id)
LEFT JOIN lookups p ON p.list_name = 'product' AND p.product_id = s.product_id
LEFT JOIN lookups m ON m.list_name = 'measure' AND m.code_id = s.measure_id
LEFT JOIN lookups c ON c.list_name = 'channel' AND c.code_id = s.channel_id
LEFT JOIN lookups g ON g.list_name = 'program' AND g.code_id = s.program_id
LEFT JOIN lookups f ON f.list_name = 'import_feed' AND f.code_id = s.feed_id
LEFT JOIN entity_master e ON e.entity_type = 1 AND e.entity_id = s.entity_id
LEFT JOIN org_edges a
       ON a.child_id = s.entity_id AND upper(rtrim(child_type, ' ')) = 'PRESCRIBER'
      AND upper(rtrim(primary_flag, ' ')) = 'Y'
LEFT JOIN entity_master org
       ON org.entity_type = 2 AND org.entity_id = if(s.entity_type <> 2, a.parent_id, s.entity_id)
