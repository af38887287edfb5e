-- uses: trade_contents
WITH arrivals AS (
    SELECT *,
           list(content) OVER (
               PARTITION BY src_id ORDER BY history_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS earlier,
           CASE WHEN src_id IS NULL THEN 'unkeyed'
                WHEN earlier IS NULL THEN 'new'
                WHEN earlier[-1] = content THEN 'resent'
                WHEN list_contains(earlier, content) THEN 'reverted'
                ELSE 'corrected' END AS kind
    FROM trade_contents
)
SELECT loaded_at::DATE AS load_date, upper(rtrim(distributor, ' ')) AS distributor,
       count(*) FILTER (kind = 'new') AS new_rows,
       count(*) FILTER (kind = 'resent') AS resent_rows,
       count(*) FILTER (kind = 'corrected') AS corrected_rows,
       count(*) FILTER (kind = 'reverted') AS reverted_rows,
       count(*) FILTER (kind = 'unkeyed') AS unkeyed_rows
FROM arrivals
GROUP BY 1, 2
