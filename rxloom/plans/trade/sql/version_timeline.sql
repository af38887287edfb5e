-- uses: trade_contents
WITH islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY src_id ORDER BY history_id)
               - row_number() OVER (PARTITION BY src_id, content ORDER BY history_id) AS island
    FROM trade_contents
    WHERE src_id IS NOT NULL
),
runs AS (
    SELECT src_id, content, min(history_id) AS first_history_id, max(history_id) AS last_history_id,
           count(*) AS sends, arg_min(loaded_at, history_id) AS valid_from
    FROM islands
    GROUP BY src_id, content, island
)
SELECT src_id, (row_number() OVER in_order)::INT AS version_number,
       first_history_id, last_history_id, sends, valid_from,
       lead(valid_from) OVER in_order AS valid_to,
       first_history_id > min(first_history_id) OVER (PARTITION BY src_id, content) AS is_revert
FROM runs
WINDOW in_order AS (PARTITION BY src_id ORDER BY first_history_id)
