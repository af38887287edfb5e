WITH RECURSIVE named AS (
    SELECT DISTINCT entity_id, feed_id, nullif(upper(rtrim(provider_identifier, ' ')), '') AS name
    FROM outlet_xref
    WHERE entity_id IS NOT NULL
),
links AS (
    SELECT a.entity_id AS here, b.entity_id AS there FROM named a JOIN named b USING (feed_id, name)
),
reached AS (
    SELECT entity_id, entity_id AS member FROM named
    UNION
    SELECT entity_id, there FROM reached JOIN links ON here = member
)
SELECT entity_id, min(member) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY entity_id
