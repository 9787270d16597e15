WITH steps AS (
    SELECT
        run_id, source_env,
        lag(run_id) OVER (PARTITION BY source_env ORDER BY started_at, run_id) AS previous_run_id
    FROM snapshots
    WHERE has_fields AND source_env IS NOT NULL
    QUALIFY previous_run_id IS NOT NULL
),
later AS (
    SELECT s.*, collection, field, data_type, is_nullable
    FROM steps s JOIN snapshot_definitions d ON d.run_id = s.run_id
),
earlier AS (
    SELECT s.*, collection, field, data_type, is_nullable
    FROM steps s JOIN snapshot_definitions d ON d.run_id = s.previous_run_id
)
SELECT
    run_id, collection, field, source_env, previous_run_id,
    CASE WHEN o.run_id IS NULL THEN 'new' WHEN n.run_id IS NULL THEN 'deleted'
        ELSE 'edited' END AS change,
    o.data_type AS old_type, n.data_type AS new_type
FROM later n FULL JOIN earlier o USING (run_id, source_env, previous_run_id, collection, field)
WHERE change <> 'edited'
    OR o.data_type IS DISTINCT FROM n.data_type OR o.is_nullable IS DISTINCT FROM n.is_nullable
