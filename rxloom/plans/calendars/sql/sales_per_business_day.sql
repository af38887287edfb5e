-- uses: calendar_days
WITH monthly AS (
    SELECT product_id, date_trunc('month', day)::DATE AS sale_month,
           coalesce(sum(qty), 0) AS qty,
           coalesce(sum(qty) FILTER (holiday_name IS NOT NULL), 0) AS holiday_qty,
           coalesce(sum(qty) FILTER (holiday_name IS NULL AND isodow(day) > 5), 0) AS weekend_qty
    FROM staged_sales
    JOIN calendar_days ON day = transaction_date
    GROUP BY ALL
),
lengths AS (
    SELECT date_trunc('month', day)::DATE AS sale_month, count(*)::INT AS business_days
    FROM calendar_days
    WHERE is_business_day
    GROUP BY ALL
)
SELECT *, qty::DOUBLE / business_days AS qty_per_business_day
FROM monthly
JOIN lengths USING (sale_month)
