SELECT
    run_id, count(*) AS line_count,
    count(*) FILTER (is_error) AS errors, count(*) FILTER (is_duplicate) AS duplicates,
    max(line_no) AS last_line_no, max(logged_at) AS last_logged_at
FROM log_lines
GROUP BY run_id
