-- uses: tagged_sales
SELECT row_id, feed_id, product_id, transaction_date, qty, market FROM tagged_sales
