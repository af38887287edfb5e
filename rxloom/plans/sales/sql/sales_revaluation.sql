-- uses: sales_valuation
FROM sales_valuation
