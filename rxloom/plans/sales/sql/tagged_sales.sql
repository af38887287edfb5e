-- uses: feed_ids
SELECT s.*,
       CASE feed_id WHEN ids['pack_feed'] THEN 'MM'
                    WHEN ids['indication_feed'] THEN 'EC'
                    WHEN ids['oc_feed'] THEN 'OC'
                    WHEN ids['admin_feed'] THEN ['MM', 'EC'][1 + (product_id = 6300)::INT]
       END AS market
FROM staged_sales s, (SELECT map(list(feed_table), list(feed_id)) AS ids FROM feed_ids)
