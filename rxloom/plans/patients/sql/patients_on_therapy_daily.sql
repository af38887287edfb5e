-- uses: therapy_stints, census_dates
SELECT pharmacy, census_date,
       count(*) FILTER (census_date BETWEEN start_date AND end_date) AS on_therapy,
       count(*) FILTER (census_date = start_date AND stint = 1) AS new_starts,
       count(*) FILTER (census_date = start_date AND stint > 1) AS restarts
FROM therapy_stints, census_dates
GROUP BY ALL
