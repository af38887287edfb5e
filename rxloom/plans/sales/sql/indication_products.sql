-- uses: clean_lists
SELECT r.code, p.product_id, p.product_key, p.factor
FROM clean_lists r
JOIN clean_lists p USING (product_key)
WHERE r.list_name = 'pack_ref' AND p.list_name = 'market_product'
  AND p.market = 'EC' AND p.flag = 'Y' AND p.brand IN ('QUILLARA', 'OSTRELIMAB')
