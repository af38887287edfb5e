WITH requests AS (
    SELECT *, (SELECT max(history_id) FROM trade_history WHERE src_id = o.src_id) AS latest
    FROM (SELECT src_id, ref_history_id, count(*) AS copies FROM trade_overrides GROUP BY ALL) o
)
SELECT r.src_id, ref_history_id, copies,
       CASE WHEN r.src_id IS NULL OR ref_history_id IS NULL THEN 'incomplete'
            WHEN h.history_id IS NULL THEN 'unknown_version'
            WHEN h.src_id = r.src_id
                THEN if(h.history_id = latest, 'latest_version', 'older_version')
            ELSE 'wrong_record' END AS verdict,
       latest AS latest_history_id
FROM requests r
LEFT JOIN trade_history h ON h.history_id = ref_history_id
