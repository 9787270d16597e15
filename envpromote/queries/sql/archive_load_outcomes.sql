SELECT
    run_id,
    CASE WHEN import_exit = 0 THEN 'completed'
        WHEN errors = duplicates AND errors > 0 THEN 'duplicates_only'
        ELSE 'some_errors' END AS outcome,
    errors, duplicates, errors - duplicates AS other_errors
FROM log_totals
WHERE run_mode = 'full' AND import_exit IS NOT NULL
