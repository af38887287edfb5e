-- uses: conform_pack_feed, conform_indication_feed, conform_weekly_feed
-- uses: feed_ids, feed_reject_audit
WITH sent AS (
    SELECT source_table, feed_id, count(*) AS raw_rows, coalesce(sum(units), 0) AS raw_units
    FROM (
        SELECT 'staged_sales' AS source_table, feed_id, qty AS units FROM staged_sales
        UNION ALL SELECT 'weekly_feed', feed_id, qty FROM weekly_feed
        UNION ALL SELECT feed_table, feed_id, pack_units
                  FROM pack_feed JOIN feed_ids ON feed_table = 'pack_feed'
        UNION ALL SELECT feed_table, feed_id, units
                  FROM indication_feed JOIN feed_ids ON feed_table = 'indication_feed'
    )
    GROUP BY ALL
),
accepted AS (
    SELECT feed_table AS source_table, feed_id, a.row_count, raw_units
    FROM feed_reject_audit a JOIN feed_ids USING (feed_table)
    WHERE outcome = 'loaded'
    UNION ALL FROM sent WHERE source_table = 'staged_sales'
),
conformed AS (
    SELECT feed_table AS source_table, feed_id, product_id, 1 AS measure_id, channel_id,
           NULL::BIGINT AS program_id, entity_id, qty
    FROM (
        SELECT 'pack_feed' AS feed_table, product_id, 3 AS channel_id, entity_id, qty
        FROM conform_pack_feed
        UNION ALL SELECT 'weekly_feed', product_id, 3, entity_id, qty FROM conform_weekly_feed
        UNION ALL SELECT 'indication_feed', product_id, channel_id, entity_id, qty
                  FROM conform_indication_feed
    ) JOIN feed_ids USING (feed_table)
    UNION ALL
    SELECT 'staged_sales', feed_id, product_id, measure_id, channel_id, program_id, entity_id, qty
    FROM staged_sales
),
listed AS (
    SELECT list_name AS list, if(list_name = 'product', product_id, code_id) AS id FROM lookups
),
counted AS (
    SELECT *,
           (SELECT greatest(count(*), 1) FROM listed WHERE list = 'product' AND id = product_id)
           * (SELECT greatest(count(*), 1) FROM listed WHERE list = 'measure' AND id = measure_id)
           * (SELECT greatest(count(*), 1) FROM listed WHERE list = 'channel' AND id = channel_id)
           * (SELECT greatest(count(*), 1) FROM listed WHERE list = 'program' AND id = program_id)
           * (SELECT greatest(count(*), 1) FROM listed WHERE list = 'import_feed' AND id = feed_id)
               AS labelled,
           (SELECT greatest(count(*), 1) FROM org_edges
            WHERE child_id = entity_id AND upper(rtrim(child_type, ' ')) = 'PRESCRIBER'
              AND upper(rtrim(primary_flag, ' ')) = 'Y') AS affiliated
    FROM conformed
)
SELECT s.*,
       s.raw_rows - coalesce(a.row_count, 0) AS dropped_rows,
       s.raw_units - coalesce(a.raw_units, 0) AS dropped_units,
       count(labelled) AS conformed_rows,
       coalesce(sum(qty), 0) AS conformed_qty,
       coalesce(sum(labelled - 1), 0)::BIGINT AS label_extra_rows,
       coalesce(sum(qty * (labelled - 1)), 0) AS label_extra_qty,
       coalesce(sum(labelled * (affiliated - 1)), 0)::BIGINT AS affiliation_extra_rows,
       coalesce(sum(qty * (labelled * (affiliated - 1))), 0) AS affiliation_extra_qty,
       coalesce(sum(labelled * affiliated), 0)::BIGINT AS fact_rows,
       coalesce(sum(qty * (labelled * affiliated)), 0) AS fact_qty
FROM sent s
LEFT JOIN accepted a ON a.source_table = s.source_table AND a.feed_id IS NOT DISTINCT FROM s.feed_id
LEFT JOIN counted c ON c.source_table = s.source_table AND c.feed_id IS NOT DISTINCT FROM s.feed_id
GROUP BY ALL
