-- uses: sales_org_attribution
SELECT year(transaction_date)::INT AS sale_year, tier,
       if(depth >= 1, grandparent_id, NULL) AS grandparent_id,
       if(depth >= 2, parent_id, NULL) AS parent_id,
       if(depth >= 3, organization_id, NULL) AS organization_id,
       count(*) AS row_count, coalesce(sum(qty), 0) AS qty, count(DISTINCT entity_id) AS buyers
FROM sales_org_attribution,
     (VALUES (0, 'total'), (1, 'grandparent'), (2, 'parent'), (3, 'organization')) t(depth, tier)
WHERE transaction_date IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
