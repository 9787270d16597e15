WITH failing AS (
    SELECT env, 'protected_tables_exist' AS check_name
    FROM (FROM envs CROSS JOIN wide) ANTI JOIN public_tables USING (env, table_name)
    UNION ALL
    SELECT env, 'actor_types' FROM public_columns
    WHERE column_name IN ('user_created', 'user_updated') AND data_type <> 'uuid'
    UNION ALL
    SELECT env, 'users_present' FROM envs ANTI JOIN cms_users USING (env)
    UNION ALL
    SELECT env, 'slug_filled' FROM articles WHERE slug IS NULL
    UNION ALL
    SELECT env, 'slug_unique' FROM articles QUALIFY count(slug) OVER (PARTITION BY env, slug) > 1
    UNION ALL
    SELECT env, 'translation_key_filled' FROM articles_translations
    WHERE articles_id IS NULL OR languages_code IS NULL
    UNION ALL
    SELECT env, 'translation_key_unique' FROM articles_translations
    WHERE articles_id IS NOT NULL AND languages_code IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY env, articles_id, languages_code) > 1
),
checks AS (
    SELECT env, unnest([
        'protected_tables_exist', 'actor_types', 'users_present', 'slug_filled', 'slug_unique',
        'translation_key_filled', 'translation_key_unique'
    ]) AS check_name
    FROM envs
)
SELECT
    env, check_name, count(failing.env) AS failures, failures = 0 AS ok,
    bool_and(ok) OVER (PARTITION BY env) AS env_ready
FROM checks LEFT JOIN failing USING (env, check_name)
GROUP BY env, check_name
