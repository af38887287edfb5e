-- uses: typed_stock
SELECT site, inv_date, product_code, coalesce(qty_sold, 0) AS sold,
       coalesce(qty_on_hand, 0) AS on_hand, coalesce(qty_received, 0) AS received
FROM typed_stock
WHERE site IS NOT NULL AND inv_date IS NOT NULL
