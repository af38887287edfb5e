-- uses: clean_lists
WITH listed AS (
    SELECT 'outlet_identifier' AS check_name, feed_id AS key_id,
           upper(rtrim(provider_identifier, ' ')) AS key_text
    FROM outlet_xref
    WHERE feed_id IS NOT NULL AND provider_identifier IS NOT NULL
    UNION ALL
    SELECT 'outlet_parent', child_id, NULL
    FROM org_edges
    WHERE upper(rtrim(child_type, ' ')) = 'OUTLET'
    GROUP BY child_id, parent_id
    UNION ALL
    SELECT 'primary_affiliation', child_id, NULL
    FROM org_edges
    WHERE upper(rtrim(child_type, ' ')) = 'PRESCRIBER' AND upper(rtrim(primary_flag, ' ')) = 'Y'
    UNION ALL
    SELECT list_name,
           CASE WHEN list_name = 'product' THEN product_id
                WHEN list_name IN ('import_feed', 'channel', 'measure', 'program') THEN code_id END,
           CASE WHEN list_name IN ('subcategory', 'pack_ref') THEN code
                WHEN list_name = 'pack_map'
                    THEN right(repeat('0', 10) || replace(code, '-', ''), 11) END
    FROM clean_lists
)
SELECT *, count(*) AS matches
FROM listed
WHERE key_id IS NOT NULL OR key_text IS NOT NULL
GROUP BY ALL
HAVING matches > 1
