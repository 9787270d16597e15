WITH staged AS (
    SELECT *, CASE
        WHEN (
            run_mode IN ('schema', 'full', 'replace')
            AND source_env <> '' AND target_env <> '' AND source_env <> target_env
        ) IS NOT TRUE THEN 'arguments'
        WHEN run_mode = 'replace' THEN if(confirmation = 'SMART', NULL, 'confirmation')
        WHEN (source_ping AND target_ping) IS NOT TRUE THEN 'ping'
        WHEN (source_access = 200 AND target_access = 200) IS NOT TRUE THEN 'access'
        WHEN NOT accepted THEN 'snapshot'
        WHEN diff_status = 204 THEN NULL
        WHEN NOT has_diff THEN 'diff'
        WHEN (apply_status IN (200, 204)) IS NOT TRUE THEN 'apply'
    END AS early, CASE
        WHEN run_mode = 'schema' THEN NULL
        WHEN db_reachable IS NOT TRUE THEN 'database'
        WHEN backup_bytes IS NULL OR run_mode = 'full' AND backup_bytes <= 0 THEN 'backup'
        WHEN export_bytes IS NULL OR run_mode = 'full' AND export_bytes <= 0 THEN 'export'
    END AS late
    FROM answered_runs
)
SELECT
    run_id, coalesce(early, late, 'none') AS stopped_at,
    early IS NULL AND late IS NOT NULL AND run_mode = 'full' AND has_diff AS half_applied
FROM staged
