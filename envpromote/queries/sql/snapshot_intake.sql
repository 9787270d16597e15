SELECT
    run_id,
    CASE WHEN snapshot_status <> 200 THEN 'http_error'
        WHEN coalesce(snapshot_body, '') = '' THEN 'empty'
        WHEN accepted THEN 'accepted' ELSE 'invalid' END AS verdict,
    coalesce(strlen(snapshot_body), 0) AS body_bytes,
    CASE WHEN accepted THEN
        source_env || '_to_' || target_env || strftime(started_at, '_%Y%m%d_%H%M%S.json')
    END AS file_name
FROM answered_runs
WHERE snapshot_status IS NOT NULL
