WITH requests AS (
    SELECT target_env, run_id, run_mode, source_env
    FROM promotion_runs SEMI JOIN pairs USING (source_env, target_env)
    WHERE run_mode IN ('full', 'replace')
    QUALIFY row_number() OVER (PARTITION BY target_env ORDER BY started_at DESC, run_id DESC) = 1
),
sizes AS (
    SELECT env, table_name, count(row_id) AS n, count(*) FILTER (has_actor) AS actors
    FROM public_tables LEFT JOIN all_rows USING (env, table_name)
    GROUP BY ALL
),
plan AS (
    SELECT r.*, x.table_name, s, t, CASE
        WHEN run_mode = 'full' AND x.table_name IN (FROM wide) THEN 'protected'
        WHEN run_mode = 'replace' AND x.table_name IN (FROM narrow) THEN 'protected'
        WHEN s.env IS NOT NULL THEN 'loaded'
        WHEN run_mode = 'full' THEN 'untouched'
        ELSE 'dropped' END AS action
    FROM requests r
    CROSS JOIN row_tables x
    LEFT JOIN sizes s ON s.env = r.source_env AND s.table_name = x.table_name
    LEFT JOIN sizes t ON t.env = r.target_env AND t.table_name = x.table_name
    WHERE s.env IS NOT NULL OR t.env IS NOT NULL
)
SELECT
    target_env, table_name, run_id, run_mode, source_env, action,
    coalesce(t.n, 0) AS rows_before,
    CASE action WHEN 'loaded' THEN s.n WHEN 'dropped' THEN 0 ELSE rows_before END AS rows_after,
    CASE WHEN run_mode <> 'full' OR table_name IN (FROM scrub) THEN 0
        WHEN action = 'loaded' THEN s.actors ELSE coalesce(t.actors, 0) END AS actors_cleared
FROM plan
