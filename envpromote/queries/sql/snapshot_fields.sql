WITH relations AS (
    SELECT
        run_id, element ->> '$.collection' AS collection, element ->> '$.field' AS field,
        first(element ->> '$.related_collection' ORDER BY place) AS related_collection
    FROM (
        SELECT run_id, unnest(elements) AS element, generate_subscripts(elements, 1) AS place
        FROM (SELECT run_id, json_extract(document, '$.relations[*]') AS elements FROM snapshots)
    )
    GROUP BY ALL
)
SELECT run_id, field_no, collection, field, data_type, is_nullable, related_collection
FROM snapshot_elements LEFT JOIN relations USING (run_id, collection, field)
