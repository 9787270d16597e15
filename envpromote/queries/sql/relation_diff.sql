SELECT
    source_env, target_env, table_name, column_name,
    CASE WHEN t.ref_table IS NULL THEN 'new' WHEN s.ref_table IS NULL THEN 'deleted'
        ELSE 'edited' END AS change,
    s.ref_table AS source_parent, t.ref_table AS target_parent,
    if(s.ref_table IS NULL, NULL, s.on_delete) AS source_on_delete,
    if(t.ref_table IS NULL, NULL, t.on_delete) AS target_on_delete
FROM paired_columns
WHERE coalesce(s.ref_table, t.ref_table) IS NOT NULL
    AND (s.ref_table, s.ref_column, s.on_delete)
        IS DISTINCT FROM (t.ref_table, t.ref_column, t.on_delete)
