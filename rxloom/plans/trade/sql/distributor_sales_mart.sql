-- uses: typed_trade
-- Members are numbered by the load that adds them, and then by their id.
WITH early AS (
    SELECT *, upper(concat(*COLUMNS(* EXCLUDE (history_id, src_id, loaded_at)))) AS content
    FROM trade_history
    WHERE loaded_at < TIMESTAMP '2021-06-01'
),
loads AS (
    SELECT 1 AS load, dc_id, poc_id, product_code
    FROM early e
    WHERE (history_id = (SELECT min(history_id) FROM early WHERE content = e.content)
           AND content = (SELECT arg_max(content, history_id) FROM early WHERE src_id = e.src_id))
       OR EXISTS (FROM trade_overrides WHERE src_id = e.src_id AND ref_history_id = e.history_id)
    UNION ALL SELECT 2, dc_id, poc_id, product_code FROM typed_trade
),
members AS (
    SELECT dimension, upper(rtrim(id, ' ')) AS member, min(load) AS first_load,
           row_number() OVER (PARTITION BY dimension ORDER BY first_load, member) AS key
    FROM loads UNPIVOT (id FOR dimension IN (dc_id, poc_id, product_code))
    WHERE member <> ''
    GROUP BY dimension, member
)
SELECT history_id, src_id, sale_day AS sale_date, units AS qty_units, current AS amount_current,
       historic AS amount_historic,
       coalesce(dc.key, 0) AS dc_key, dc.member AS dc_id,
       first(if(dc.key > 0, distributor, NULL)) OVER centre AS distributor,
       coalesce(poc.key, 0) AS poc_key, poc.member AS poc_id,
       first(if(poc.key > 0, poc_name, NULL)) OVER point AS poc_name,
       first(if(poc.key > 0, poc_trade_class, NULL)) OVER point AS poc_trade_class,
       first(if(poc.key > 0, poc_state, NULL)) OVER point AS poc_state,
       poc.first_load AS poc_first_load,
       coalesce(code.key, 0) AS pack_key, code.member AS product_code,
       first(if(code.key > 0, brand, NULL)) OVER product AS brand
FROM typed_trade s
LEFT JOIN members dc ON dc.dimension = 'dc_id' AND dc.member = upper(rtrim(s.dc_id, ' '))
LEFT JOIN members poc ON poc.dimension = 'poc_id' AND poc.member = upper(rtrim(s.poc_id, ' '))
LEFT JOIN members code
       ON code.dimension = 'product_code' AND code.member = upper(rtrim(s.product_code, ' '))
WINDOW centre AS (PARTITION BY dc.key ORDER BY history_id DESC),
       point AS (PARTITION BY poc.key ORDER BY history_id DESC),
       product AS (PARTITION BY code.key ORDER BY history_id DESC)
