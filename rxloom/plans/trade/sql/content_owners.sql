-- uses: trade_contents
-- For each record, the first version anywhere that had the record's latest content.
WITH latest AS (
    SELECT src_id, max(history_id) AS latest_history_id, arg_max(content, history_id) AS content,
           count(DISTINCT content) AS contents
    FROM trade_contents
    WHERE src_id IS NOT NULL
    GROUP BY src_id
)
SELECT latest.src_id, latest_history_id, contents,
       arg_min_null(alike.src_id, alike.history_id) AS owner_src_id,
       min(alike.history_id) AS owner_history_id,
       count(DISTINCT alike.src_id) AS sharing_records
FROM latest
JOIN trade_contents alike USING (content)
GROUP BY ALL
