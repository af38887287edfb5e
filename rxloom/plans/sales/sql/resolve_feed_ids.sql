-- uses: feed_ids
SELECT *,
       if(registry = 'master_feed',
          (SELECT count(*) FROM outlet_xref WHERE feed_id = f.feed_id),
          (SELECT count(*) FROM staged_sales WHERE feed_id = f.feed_id)
              + (SELECT count(*) FROM weekly_feed WHERE feed_id = f.feed_id)) AS row_count
FROM feed_ids f
