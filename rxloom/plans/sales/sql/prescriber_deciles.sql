WITH prescribers AS (
    SELECT entity_id AS prescriber_id, sum(qty) AS qty
    FROM staged_sales
    WHERE entity_type = 1 AND entity_id IS NOT NULL
      AND entity_id NOT IN (SELECT entity_id FROM entity_master
                            WHERE upper(rtrim(is_restricted, ' ')) = 'Y')
    GROUP BY entity_id
    HAVING sum(qty) > 0
)
SELECT *,
       sum(qty) OVER (ORDER BY qty) - sum(qty) OVER (PARTITION BY qty) AS qty_below,
       (1 + (qty_below * 100000)::HUGEINT // (sum(qty) OVER () * 10000)::HUGEINT)::INT AS decile
FROM prescribers
