-- Every version with its whole content as text.
SELECT *, upper(concat(*COLUMNS(* EXCLUDE (history_id, src_id, loaded_at)))) AS content
FROM trade_history
