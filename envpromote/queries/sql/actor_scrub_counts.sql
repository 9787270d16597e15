SELECT
    env, table_name,
    count(DISTINCT row_id) AS row_count,
    count(DISTINCT row_id) FILTER (value IS NOT NULL) AS present_changed,
    if(count(DISTINCT column_name) = 2, present_changed, 0) AS strict_changed,
    present_changed - strict_changed AS left_behind
FROM public_columns
JOIN stored_columns USING (table_name, column_name)
LEFT JOIN all_values USING (env, table_name, column_name)
WHERE column_name IN ('user_created', 'user_updated') AND table_name NOT IN (FROM scrub)
GROUP BY env, table_name
