-- uses: referral_statuses
WITH latest AS (
    SELECT pharmacy,
           coalesce(MAP {'SHIPPED': 3, 'PENDING': 2, 'APPROVED': 2,
                         'DENIED': 1, 'CANCELLED': 1, 'DISCONTINUED': 1}[status], 0) AS code
    FROM referral_statuses
    WHERE status_date <= DATE '2021-06-30'
    QUALIFY row_number() OVER (
        PARTITION BY referral_id ORDER BY status_date DESC, status_id DESC
    ) = 1
)
SELECT pharmacy, color_code, ['Gray', 'Red', 'Yellow', 'Green'][color_code + 1] AS color,
       count(*) FILTER (code = color_code) AS referrals,
       360 * count(*) FILTER (code < color_code) / count(*) AS start_degrees,
       360 * count(*) FILTER (code <= color_code) / count(*) AS end_degrees
FROM (SELECT DISTINCT pharmacy, code AS color_code FROM latest)
JOIN latest USING (pharmacy)
GROUP BY pharmacy, color_code
