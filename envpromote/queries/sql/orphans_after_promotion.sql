WITH states AS (
    SELECT
        'full' AS run_mode, table_name, if(starts_with(table_name, 'article'), 'dev', 'prod') AS env
    FROM row_tables
    UNION ALL
    SELECT 'replace', table_name, if(table_name IN ('cms_users', 'cms_settings'), 'prod', 'dev')
    FROM row_tables
    WHERE table_name <> 'reader_comments'
),
pointers AS (
    SELECT run_mode, table_name, row_id, column_name, CASE
        WHEN column_name IN ('parent_id', 'articles_id') THEN 'articles'
        WHEN column_name IN ('hero_image', 'file_id', 'avatar', 'project_logo') THEN 'cms_files'
        WHEN column_name IN ('reviewer', 'uploaded_by') THEN 'cms_users'
        WHEN column_name IN ('user_created', 'user_updated') AND run_mode = 'replace'
            THEN 'cms_users'
    END AS parent_table, value AS missing_id
    FROM states JOIN all_values USING (env, table_name)
    WHERE parent_table IS NOT NULL AND value IS NOT NULL
),
ids AS (
    SELECT run_mode, table_name AS parent_table, row_id AS missing_id
    FROM states JOIN all_rows USING (env, table_name)
)
SELECT * FROM pointers ANTI JOIN ids USING (run_mode, parent_table, missing_id)
