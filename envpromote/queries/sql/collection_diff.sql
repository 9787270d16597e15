SELECT
    source_env, target_env, table_name,
    CASE WHEN count(t.env) = 0 THEN 'new' WHEN count(s.env) = 0 THEN 'deleted'
        ELSE 'edited' END AS change,
    count(s.env)::INTEGER AS source_columns, count(t.env)::INTEGER AS target_columns
FROM paired_columns
GROUP BY source_env, target_env, table_name
HAVING bool_or(s.env IS NULL OR t.env IS NULL OR s.is_primary <> t.is_primary)
