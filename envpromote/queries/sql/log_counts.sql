SELECT run_id, run_mode IS NOT NULL AS recorded, line_count, errors, duplicates
FROM log_totals
WHERE line_count > 0 OR import_exit IS NOT NULL
