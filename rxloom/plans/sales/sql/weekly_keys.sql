-- uses: clean_lists, feed_ids
-- The weekly feed with the keys that it is matched by.
WITH feed AS (
    SELECT upper(rtrim(COLUMNS(* EXCLUDE (feed_id, transaction_date, qty)), ' ')),
           feed_id, transaction_date, qty, (SELECT max(width) FROM clean_lists) AS width
    FROM weekly_feed
)
SELECT transaction_date, qty, outlet_subcat_code,
       feed_id = (SELECT feed_id FROM feed_ids WHERE feed_table = 'weekly_feed') AS is_wanted,
       if(length(product_group) <= width, lpad(product_group, width, '0'), NULL) AS padded_key,
       outlet_number || if(ins_number LIKE 'NS%', '^I' || ins_number, '') AS provider_identifier
FROM feed
