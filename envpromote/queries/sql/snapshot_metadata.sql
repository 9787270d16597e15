SELECT
    run_id,
    snapshot_json IS NOT NULL AS is_json,
    wrapped,
    coalesce(list_contains(json_keys(document), 'version'), false) AS has_version,
    coalesce(list_contains(json_keys(document), 'platform'), false) AS has_platform,
    coalesce(list_contains(json_keys(document), 'vendor'), false) AS has_vendor,
    if(json_type(document, '$.platform') = 'VARCHAR', document ->> '$.platform', NULL) AS platform,
    if(json_type(document, '$.vendor') = 'VARCHAR', document ->> '$.vendor', NULL) AS vendor
FROM snapshots
