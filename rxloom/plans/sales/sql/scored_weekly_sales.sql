-- uses: clean_lists, conform_weekly_feed
SELECT *,
       2 - if(product_id <> 1840, 1, 0) - if(
           (SELECT count(*) > 0 AND count(*) = count(*) FILTER (flag = 'Y') FROM clean_lists
            WHERE list_name = 'subcat_rule' AND code = w.outlet_subcat_code AND market = w.market)
           AND NOT EXISTS (FROM clean_lists
                           WHERE list_name = 'account_rule' AND code = w.org_type AND flag <> 'Y'),
           1, 0) AS is_excluded
FROM conform_weekly_feed w
