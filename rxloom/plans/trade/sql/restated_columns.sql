WITH fields AS (
    FROM trade_history
    UNPIVOT INCLUDE NULLS (
        new_value FOR column_name IN (COLUMNS(* EXCLUDE (history_id, src_id, loaded_at)))
    )
)
SELECT history_id, column_name, src_id,
       lag(history_id) OVER in_order AS previous_history_id,
       lag(new_value) OVER in_order AS old_value,
       new_value
FROM fields
WHERE src_id IS NOT NULL
WINDOW in_order AS (PARTITION BY src_id, column_name ORDER BY history_id)
QUALIFY previous_history_id IS NOT NULL
    AND upper(coalesce(old_value, '')) <> upper(coalesce(new_value, ''))
