WITH periods AS (
    SELECT 'last_' || weeks || '_weeks' AS period, as_of - 7 * weeks + 1 AS period_start,
           as_of AS period_end, as_of - 14 * weeks + 1 AS prior_start,
           as_of - 7 * weeks AS prior_end
    FROM (SELECT DATE '2021-06-30' AS as_of, unnest([4, 13, 26, 52]) AS weeks)
    UNION ALL
    SELECT unit || '_to_date', date_trunc(unit, DATE '2021-06-30')::DATE, DATE '2021-06-30',
           date_trunc(unit, DATE '2020-06-30')::DATE, DATE '2020-06-30'
    FROM (SELECT unnest(['month', 'quarter', 'year']) AS unit)
),
purchases AS (
    SELECT product_id, periods.*, entity_id,
           sum(qty) FILTER (transaction_date >= period_start) AS units,
           sum(qty) FILTER (transaction_date <= prior_end) AS prior_units,
           max(transaction_date >= period_start) AS buys,
           max(transaction_date <= prior_end) AS bought
    FROM staged_sales
    JOIN periods
      ON transaction_date BETWEEN period_start AND period_end
      OR transaction_date BETWEEN prior_start AND prior_end
    WHERE product_id IS NOT NULL AND is_excluded = 0
    GROUP BY ALL
),
totals AS (
    SELECT product_id, period, period_start, period_end, prior_start, prior_end,
           coalesce(sum(units), 0) AS qty, coalesce(sum(prior_units), 0) AS prior_qty,
           count(entity_id) FILTER (buys) AS buyers,
           count(entity_id) FILTER (bought) AS prior_buyers,
           count(entity_id) FILTER (NOT bought) AS gained_buyers,
           count(entity_id) FILTER (NOT buys) AS lost_buyers
    FROM purchases
    GROUP BY ALL
)
SELECT *, if(prior_qty > 0, (qty - prior_qty)::DOUBLE / prior_qty, NULL) AS growth FROM totals
