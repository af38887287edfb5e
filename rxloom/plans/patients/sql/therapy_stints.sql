-- uses: stint_snapshots
SELECT * EXCLUDE (as_of) FROM stint_snapshots WHERE as_of = DATE '2021-06-30'
