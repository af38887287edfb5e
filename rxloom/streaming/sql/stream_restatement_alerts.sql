-- uses: trade_contents
SELECT v.history_id, v.src_id, earlier.history_id AS previous_history_id,
       row_number() OVER (PARTITION BY v.src_id ORDER BY v.history_id)::INT AS alert_number,
       earlier.qty_units AS old_qty_units, v.qty_units AS new_qty_units
FROM trade_contents v
ASOF JOIN trade_contents earlier ON v.src_id = earlier.src_id AND v.history_id > earlier.history_id
WHERE v.content <> earlier.content
