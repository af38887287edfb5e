-- uses: referral_attributes
SELECT pharmacy, anchor_month,
       count(*) AS referrals,
       count(*) FILTER (is_approved = 1) AS approved,
       count(*) FILTER (is_denied = 1) AS denied,
       count(*) FILTER (is_appealed = 1) AS appealed,
       count(*) FILTER (is_cancelled = 1) AS cancelled,
       count(*) FILTER (is_transferred = 1) AS transferred,
       count(*) FILTER (is_incomplete = 1) AS incomplete,
       count(*) FILTER (is_shipped = 1) AS shipped,
       avg(is_shipped) AS ship_rate,
       median(first_ship_date - referral_date) FILTER (first_ship_date >= referral_date)
           AS median_days_to_ship,
       avg(incomplete_days) AS mean_incomplete_days
FROM referral_attributes
WHERE referral_id IS NOT NULL
GROUP BY CUBE (pharmacy, anchor_month)
