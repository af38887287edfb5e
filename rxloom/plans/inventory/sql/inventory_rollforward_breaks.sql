-- uses: shelf_reports
SELECT r.site, r.product_code, r.inv_date, earlier.inv_date AS previous_date,
       earlier.on_hand + r.received - r.sold AS expected_on_hand,
       r.on_hand,
       r.on_hand - expected_on_hand AS difference
FROM shelf_reports r
ASOF JOIN shelf_reports earlier
  ON r.site = earlier.site AND r.product_code = earlier.product_code
 AND r.inv_date > earlier.inv_date
WHERE difference <> 0
