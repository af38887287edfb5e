-- uses: scored_weekly_sales
SELECT * EXCLUDE (row_id, product_key) FROM scored_weekly_sales
