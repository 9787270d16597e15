WITH sections AS (
    SELECT run_id, line_no, line[40:-2] AS qualified_name
    FROM log_lines
    WHERE regexp_full_match(line, '(?s)pg_restore: processing data for table ".*"')
),
loads AS (
    SELECT s.*, count(*) FILTER (is_error) IN (0, count(*) FILTER (is_duplicate)) AS has_rows
    FROM log_lines l ASOF JOIN sections s ON s.run_id = l.run_id AND l.line_no >= s.line_no
    GROUP BY ALL
)
SELECT
    e.run_id, target_env, e.table_name,
    CASE WHEN count(has_rows) > 0 THEN 'load_failed'
        WHEN min(import_exit) = 0 OR e.run_id IN (
            SELECT run_id FROM log_lines GROUP BY run_id HAVING count(line) < max(line_no)
        ) THEN 'log_incomplete'
        ELSE 'never_loaded' END AS reason
FROM listing_entries e
JOIN promotion_runs r ON r.run_id = e.run_id AND import_exit IS NOT NULL
JOIN public_tables t ON t.env = target_env AND t.table_name = e.table_name
LEFT JOIN loads l ON l.run_id = e.run_id AND qualified_name = 'public.' || e.table_name
WHERE e.run_id IN (SELECT run_id FROM import_log)
GROUP BY e.run_id, target_env, e.table_name
HAVING bool_or(has_rows) IS NOT TRUE
