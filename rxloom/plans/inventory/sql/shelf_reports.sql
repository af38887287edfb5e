-- uses: usable_stock
SELECT site, product_code, inv_date,
       sum(sold) AS sold, sum(on_hand) AS on_hand, sum(received) AS received
FROM usable_stock
WHERE product_code IS NOT NULL
GROUP BY ALL
