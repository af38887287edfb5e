WITH contents AS (
    SELECT history_id, src_id,
           [upper(coalesce(field, ''))
            FOR field IN list_value(*COLUMNS(* EXCLUDE (history_id, src_id, loaded_at)))] AS fields
    FROM trade_history
),
chosen AS (
    SELECT src_id, min(history_id) AS history_id, is_restatement
    FROM (
        SELECT src_id, arg_max(fields, history_id) AS fields,
               if(count(DISTINCT fields) > 1, 'Y', 'N') AS is_restatement
        FROM contents
        GROUP BY src_id
    )
    JOIN contents USING (src_id, fields)
    GROUP BY ALL
    UNION
    SELECT src_id, ref_history_id, 'N' FROM trade_overrides
)
FROM trade_history JOIN chosen USING (history_id, src_id)
