SELECT
    run_id, date_trunc('minute', logged_at) AS minute_start, target_env, count(*) AS line_count,
    count(*) FILTER (line = 'INSERT 0 1') AS inserted, count(*) FILTER (is_error) AS errors
FROM log_lines LEFT JOIN promotion_runs USING (run_id)
GROUP BY ALL
