SELECT last_day(unnest(generate_series(DATE '2019-01-01', DATE '2021-06-01', INTERVAL 1 MONTH)))
       AS month_end
