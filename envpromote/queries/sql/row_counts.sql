SELECT
    env, table_name,
    (env, table_name) IN (SELECT (env, table_name) FROM public_tables) AS present,
    count(row_id) AS row_count
FROM (FROM (FROM envs UNION SELECT env FROM all_rows) CROSS JOIN row_tables)
LEFT JOIN all_rows USING (env, table_name)
GROUP BY env, table_name
