-- uses: sales_org_attribution
WITH buyers AS (
    SELECT (year(transaction_date) + lag)::INT AS sale_year, tier,
           if(depth >= 1, grandparent_id, NULL) AS grandparent_id,
           if(depth >= 2, parent_id, NULL) AS parent_id,
           if(depth >= 3, organization_id, NULL) AS organization_id,
           entity_id, bool_or(lag = 0) AS buys, bool_or(lag = 1) AS bought
    FROM sales_org_attribution, range(2) lags(lag),
         (VALUES (0, 'total'), (1, 'grandparent'), (2, 'parent'), (3, 'organization'))
             AS tiers(depth, tier)
    WHERE entity_id IS NOT NULL AND sale_year <= 2021
    GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT sale_year, tier, grandparent_id, parent_id, organization_id,
       count(*) FILTER (buys) AS buyers, count(*) FILTER (buys AND bought) AS retained,
       count(*) FILTER (NOT bought) AS gained, count(*) FILTER (NOT buys) AS lost
FROM buyers
GROUP BY ALL
