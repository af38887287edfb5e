-- uses: content_owners
SELECT h.*, flag AS is_restatement
FROM trade_history h, (VALUES ('Y'), ('N')) AS flags(flag)
WHERE EXISTS (FROM content_owners
              WHERE src_id = h.src_id AND owner_history_id = h.history_id
                AND flag = if(contents > 1, 'Y', 'N'))
   OR EXISTS (FROM trade_overrides
              WHERE src_id = h.src_id AND ref_history_id = h.history_id AND flag = 'N')
