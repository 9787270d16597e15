SELECT
    source_env, target_env, table_name, column_name,
    CASE WHEN t.env IS NULL THEN 'new' WHEN s.env IS NULL THEN 'deleted'
        ELSE 'edited' END AS change,
    CASE WHEN change = 'edited' THEN concat_ws(
        ',',
        if(s.data_type <> t.data_type, 'data_type', NULL),
        if(s.is_nullable <> t.is_nullable, 'is_nullable', NULL),
        if(s.column_default IS DISTINCT FROM t.column_default, 'column_default', NULL)
    ) END AS changed_attributes,
    s.data_type AS source_type, t.data_type AS target_type
FROM paired_columns
WHERE changed_attributes IS DISTINCT FROM ''
