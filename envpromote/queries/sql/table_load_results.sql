WITH sections AS (
    SELECT run_id, line_no, line[40:-2] AS table_name
    FROM log_lines
    WHERE regexp_full_match(line, '(?s)pg_restore: processing data for table ".*"')
),
counted AS (
    SELECT s.*, count(*) FILTER (is_error) AS errors, count(*) FILTER (is_duplicate) AS duplicates
    FROM log_lines l ASOF JOIN sections s ON s.run_id = l.run_id AND l.line_no >= s.line_no
    GROUP BY ALL
)
SELECT
    run_id, line_no, table_name,
    CASE WHEN errors = 0 THEN 'loaded' WHEN errors = duplicates THEN 'duplicates_only'
        ELSE 'failed' END AS status,
    errors, duplicates
FROM counted
