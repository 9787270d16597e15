SELECT
    *,
    CASE WHEN table_name IN (FROM wide) THEN 'protected' WHEN NOT in_source THEN 'untouched'
        WHEN in_target THEN 'refreshed' ELSE 'created' END AS full_action,
    CASE WHEN table_name IN (FROM narrow) THEN 'protected' WHEN NOT in_source THEN 'dropped'
        WHEN in_target THEN 'replaced' ELSE 'created' END AS replace_action
FROM (
    SELECT
        source_env, target_env, table_name,
        bool_or(env = source_env) AS in_source, bool_or(env = target_env) AS in_target
    FROM pairs JOIN public_tables ON env IN (source_env, target_env)
    GROUP BY ALL
)
