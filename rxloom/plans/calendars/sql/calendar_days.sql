-- Every day of two centuries, with its holiday and a running count of business days.
WITH days AS (
    SELECT day, month(day) AS m, dayofmonth(day) AS d, dayname(day) AS weekday
    FROM (SELECT unnest(range(DATE '1890-01-01', DATE '2110-01-01', INTERVAL 1 DAY))::DATE AS day)
),
named AS (
    SELECT day, weekday,
           CASE WHEN m = 12 AND d = 25 THEN 'Christmas Day'
                WHEN m = 11 AND weekday = 'Thursday' AND d BETWEEN 22 AND 28 THEN 'Thanksgiving Day'
                WHEN m = 11 AND (d = 11 AND weekday NOT IN ('Saturday', 'Sunday')
                                 OR d = 10 AND weekday = 'Friday'
                                 OR d = 12 AND weekday = 'Monday') THEN 'Veterans Day'
                WHEN m = 10 AND weekday = 'Monday' AND d BETWEEN 8 AND 14 THEN 'Columbus Day'
                WHEN m = 9 AND weekday = 'Monday' AND d <= 7 THEN 'Labor Day'
                WHEN m = 7 AND (d = 4 AND weekday <> 'Sunday' OR d = 5 AND weekday = 'Monday')
                    THEN 'Independence Day'
                WHEN m = 6 AND (d = 19 AND weekday <> 'Sunday' OR d = 20 AND weekday = 'Monday')
                     AND year(day) >= 2021 THEN 'Emancipation Day'
                WHEN m = 5 AND weekday = 'Monday' AND d >= 25 THEN 'Memorial Day'
                WHEN m = 2 AND weekday = 'Monday' AND d BETWEEN 15 AND 21 THEN 'Presidents'' Day'
                WHEN m = 1 AND (d = 20 AND weekday <> 'Sunday' OR d = 21 AND weekday = 'Monday')
                     AND year(day) % 4 = 1 THEN 'Inauguration Day'
                WHEN m = 1 AND weekday = 'Monday' AND d BETWEEN 15 AND 21
                    THEN 'Martin Luther King''s Day'
                WHEN m = 1 AND d = 1 THEN 'New Year''s Day'
           END AS holiday_name,
           holiday_name IS NULL AND isodow(day) <= 5 AS is_business_day
    FROM days
)
SELECT *, count(*) FILTER (is_business_day) OVER (ORDER BY day) AS business_days_so_far
FROM named
