-- uses: content_owners
SELECT * EXCLUDE (contents) FROM content_owners WHERE owner_src_id IS DISTINCT FROM src_id
