SELECT
    regexp_replace(regexp_replace(message, '"[^"]*"', '?', 'g'), '[0-9]+', '#', 'g') AS signature,
    count(*) AS line_count, count(DISTINCT run_id) AS run_count,
    min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM log_lines
WHERE is_error
GROUP BY ALL
