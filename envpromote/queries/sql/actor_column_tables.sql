SELECT
    env, table_name,
    bool_or(column_name = 'user_created') AS has_created,
    bool_or(column_name = 'user_updated') AS has_updated,
    count(*) OVER (PARTITION BY env)::INTEGER AS table_count
FROM public_columns
WHERE column_name IN ('user_created', 'user_updated') AND table_name NOT IN (FROM scrub)
GROUP BY env, table_name
