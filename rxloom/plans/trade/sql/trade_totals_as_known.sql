-- uses: trade_figures, month_ends
SELECT month_end AS known_on, brand, sale_month, count(*) AS records,
       coalesce(sum(units), 0) AS units
FROM (
    FROM trade_figures
    JOIN month_ends ON loaded_at::DATE <= month_end
    QUALIFY history_id = max(history_id) OVER (PARTITION BY src_id, month_end)
)
GROUP BY ALL
