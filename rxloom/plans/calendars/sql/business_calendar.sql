-- uses: calendar_days
SELECT day AS date_value, weekday AS day_name, (holiday_name IS NOT NULL)::INT AS holiday,
       is_business_day::INT AS business_day, holiday_name
FROM calendar_days
WHERE day IN (SELECT date_value FROM lookups WHERE list_name = 'calendar')
