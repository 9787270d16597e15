WITH entries AS (
    SELECT *, unnest(list) AS entry, generate_subscripts(list, 1) AS entry_no
    FROM (
        SELECT run_id, apply_status, entity, json_extract(diff_json -> entity, '$[*]') AS list
        FROM answered_runs, (VALUES ('collections'), ('fields'), ('relations')) entities(entity)
        WHERE has_diff
    )
),
elements AS (
    SELECT *, unnest(changes) AS element, generate_subscripts(changes, 1) AS change_no
    FROM (SELECT *, json_extract(entry, '$.diff[*]') AS changes FROM entries)
)
SELECT
    run_id, entity, entry_no::INTEGER AS entry_no, change_no::INTEGER AS change_no,
    entry ->> '$.collection' AS collection,
    entry ->> '$.field' AS field,
    element ->> '$.kind' AS kind,
    list_aggregate(json_extract_string(element, '$.path[*]'), 'string_agg', '.') AS path,
    (
        kind = 'D' AND path IS NULL AND entity <> 'relations'
        OR kind = 'E' AND path = 'schema.data_type'
    ) IS TRUE AS destructive,
    (apply_status IN (200, 204)) IS TRUE AS applied
FROM elements
