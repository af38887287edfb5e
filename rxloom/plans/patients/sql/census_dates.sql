SELECT unnest(generate_series(DATE '2019-01-01', DATE '2021-06-30', INTERVAL 1 DAY))::DATE
       AS census_date
