-- uses: typed_stock
SELECT *,
       concat_ws(',',
           if(coalesce(site, '') = '', 'site', NULL),
           if(inv_date IS NULL, 'inv_date', NULL),
           if(qty_sold IS NULL, 'qty_sold', NULL),
           if(qty_on_hand IS NULL, 'qty_on_hand', NULL),
           if(qty_received IS NULL, 'qty_received', NULL)) AS faults
FROM typed_stock
