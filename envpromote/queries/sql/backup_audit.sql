WITH reached AS (FROM promotion_runs WHERE db_reachable)
SELECT
    r.run_id, r.target_env,
    CASE WHEN r.backup_bytes IS NULL THEN 'failed' WHEN r.backup_bytes > 0 THEN 'usable'
        ELSE 'empty' END AS verdict,
    r.import_exit IS NOT NULL AND verdict <> 'usable' AS imported_unprotected,
    if(verdict = 'usable', r.run_id, b.run_id) AS restore_run_id,
    if(verdict = 'usable', r.started_at, b.started_at) AS restore_point
FROM reached r
LEFT JOIN reached b
    ON b.target_env = r.target_env AND b.backup_bytes > 0
    AND (b.started_at, b.run_id) < (r.started_at, r.run_id)
QUALIFY row_number() OVER (PARTITION BY r.run_id ORDER BY b.started_at DESC, b.run_id DESC) = 1
