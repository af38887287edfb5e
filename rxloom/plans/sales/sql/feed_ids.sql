-- uses: clean_lists
SELECT registry, feed_table, min(code_id) AS feed_id, count(list_name) AS matches
FROM (VALUES ('master_feed', 'dbo.pack_feed'), ('master_feed', 'dbo.indication_feed'),
             ('master_feed', 'dbo.weekly_feed'), ('import_feed', 'pack_feed'),
             ('import_feed', 'indication_feed'), ('import_feed', 'weekly_feed'),
             ('import_feed', 'oc_feed'), ('import_feed', 'admin_feed')) w(registry, feed_table)
LEFT JOIN clean_lists
       ON list_name = registry
      AND upper(feed_table) = if(list_name = 'master_feed', code,
                                 regexp_replace(string_split(code, '.')[-1], '[\[\]]', '', 'g'))
GROUP BY ALL
