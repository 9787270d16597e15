SELECT
    table_name,
    count(DISTINCT row_id) AS row_count,
    count(DISTINCT column_name)::INTEGER AS column_count,
    count(row_id) - count(value) AS null_values
FROM public_columns
JOIN stored_columns USING (table_name, column_name)
LEFT JOIN all_values USING (env, table_name, column_name)
WHERE env = 'prod'
GROUP BY table_name
