SELECT
    run_id,
    CASE WHEN import_exit = 0 THEN 'completed' WHEN import_exit = 124 THEN 'timeout'
        WHEN errors > 0 THEN 'completed_with_errors' ELSE 'failed' END AS outcome,
    errors, line_count
FROM log_totals
WHERE run_mode = 'replace' AND import_exit IS NOT NULL
