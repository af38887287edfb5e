-- uses: public_feed_names
SELECT row_id,
       if(regexp_matches(f.label, 'BIO.DISP.', 'is'), NULL, source_transaction_id)
           AS source_transaction_id,
       feed_id, coalesce(public_name, f.label) AS feed_name,
       p.product_id, p.label AS product_name, m.code_id AS measure_id, m.label AS measure_name,
       c.code_id AS channel_id, c.label AS channel_name, program_id, g.label AS program_code,
       transaction_date, qty, if(s.entity_type = 1, s.entity_id, NULL) AS prescriber_id,
       is_restricted, customer_id
FROM staged_sales s
LEFT JOIN public_feed_names USING (feed_id)
LEFT JOIN lookups p ON p.list_name = 'product' AND p.product_id = s.product_id
LEFT JOIN lookups m ON m.list_name = 'measure' AND m.code_id = s.measure_id
LEFT JOIN lookups c ON c.list_name = 'channel' AND c.code_id = s.channel_id
LEFT JOIN lookups g ON g.list_name = 'program' AND g.code_id = s.program_id
LEFT JOIN lookups f ON f.list_name = 'import_feed' AND f.code_id = s.feed_id
LEFT JOIN entity_master e ON e.entity_type = 1 AND e.entity_id = s.entity_id
