WITH counted AS (
    SELECT
        env,
        count(*) FILTER (table_name = 'cms_users') AS user_count,
        count(*) FILTER (table_name = 'cms_settings') AS settings_count,
        CASE WHEN user_count = 0 THEN 'CRITICAL' WHEN settings_count = 0 THEN 'WARNING'
            ELSE 'OK' END AS severity
    FROM envs LEFT JOIN listed_rows USING (env)
    GROUP BY env
)
SELECT *, user_count > 0 AS passed, (
    SELECT run_id FROM promotion_runs
    WHERE target_env = env AND backup_bytes > 0 AND severity <> 'OK'
    ORDER BY started_at DESC, run_id DESC
    LIMIT 1
) AS backup_run_id
FROM counted
