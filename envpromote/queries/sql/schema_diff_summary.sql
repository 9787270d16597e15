SELECT
    source_env, target_env,
    count(DISTINCT table_name) FILTER (
        s.env IS NULL OR t.env IS NULL OR s.is_primary <> t.is_primary
    ) AS collection_count,
    count(*) FILTER (
        (s.data_type, s.is_nullable, s.column_default)
        IS DISTINCT FROM (t.data_type, t.is_nullable, t.column_default)
    ) AS field_count,
    count(coalesce(s.ref_table, t.ref_table)) FILTER (
        (s.ref_table, s.ref_column, s.on_delete)
        IS DISTINCT FROM (t.ref_table, t.ref_column, t.on_delete)
    ) AS relation_count,
    collection_count + field_count + relation_count = 0 AS identical
FROM pairs LEFT JOIN paired_columns USING (source_env, target_env)
GROUP BY source_env, target_env
