-- uses: sales_fact_load
FROM sales_fact_load
