-- uses: trade_contents
WITH records AS (
    SELECT src_id, max(history_id) AS latest_history_id, count(*) AS versions,
           if(count(DISTINCT content) > 1, 'Y', 'N') AS is_restatement,
           arg_max(content, history_id) AS content
    FROM trade_contents
    GROUP BY src_id
)
SELECT src_id, history_id, latest_history_id, versions, is_restatement,
       invoice_number, sale_date, qty_units
FROM records
JOIN trade_contents USING (src_id, content)
QUALIFY history_id = min(history_id) OVER (PARTITION BY src_id)
