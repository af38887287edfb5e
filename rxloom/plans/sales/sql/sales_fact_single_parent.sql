-- swaps: outlet_rollup for single_parent_rollup
-- uses: sales_fact_load
FROM sales_fact_load
