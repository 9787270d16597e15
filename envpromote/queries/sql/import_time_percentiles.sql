-- Each group's durations in order, against which the approximate percentiles are held.
SELECT
    run_mode, date_trunc('quarter', started_at)::DATE AS quarter_start, count(*) AS run_count,
    count(*) FILTER (import_exit = 124) AS timeouts, list_sort(list(import_seconds)) AS durations
FROM promotion_runs
WHERE isfinite(import_seconds)
GROUP BY ALL
