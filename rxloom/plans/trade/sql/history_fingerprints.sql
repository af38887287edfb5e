-- uses: trade_contents
SELECT history_id, src_id, sha256(content) AS fingerprint,
       if(src_id IS NULL, NULL,
          row_number() OVER (PARTITION BY src_id, content ORDER BY history_id DESC))::INT
           AS resend_rank,
       if(src_id IS NULL, NULL, count(DISTINCT content) OVER (PARTITION BY src_id))::INT
           AS distinct_contents
FROM trade_contents
