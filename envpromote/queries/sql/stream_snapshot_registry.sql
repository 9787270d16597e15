SELECT
    source_env, run_id, started_at, strlen(snapshot_body) AS body_bytes,
    count(*) OVER (PARTITION BY source_env) AS accepted_count
FROM answered_runs
WHERE accepted AND source_env IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_env ORDER BY started_at DESC, run_id DESC) = 1
